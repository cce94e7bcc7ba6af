"""Score texts for toxicity with a weighted lexicon, and learn that lexicon from labelled documents.

Texts and terms are normalized by :mod:`scanhouse.llm.folding`, and one Aho-Corasick automaton matches all terms
and exception phrases in a single pass over the full text. Scoring requires no shuffle.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.llm.folding import normalize_words
from scanhouse.llm.tasks import map_texts, make_text_udf
from scanhouse.runtime import eager_checkpoint
from scanhouse.sources.files import staged

# Common English insults. They start with a toxic prior, which labelled data can reinforce or override.
SEED_TERMS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dimwit",
        "dumbass",
        "fuck",
        "fucking",
        "halfwit",
        "idiot",
    ),
    *(
        "imbecile",
        "jackass",
        "loser",
        "lowlife",
        "moron",
        "nitwit",
        "scum",
        "scumbag",
        "stupid",
    ),
)

# Harmless phrases that contain a word which is often an insult.
EXCEPTION_PHRASES = (
    *(
        "bastard file",
        "bastard sword",
        "circus clown",
        "clown fish",
        "garbage collect*",
        "idiot proof",
    ),
    *(
        "keep it simple stupid",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)

_STEM_LENGTHS = range(4, 9)
_SEED_DOCUMENTS = 4
_SUPPORT_PER_SOURCE = 3
_EXPECTED_TERMS = 100
_MIN_LIFT = 3
_MIN_WEIGHT = 0.1
_COUNTING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` is a stem, which matches longer words with that prefix.

    A text's evidence is the sum of its matched weights. Only the highest-weighted match at each word counts,
    matches starting inside an exception phrase are skipped, and repeated bigrams count once. Density is the
    evidence divided by the word count raised to ``length_power``. The score is a logistic function of the log
    density with slope ``steepness``, and equals 0.5 when the density is ``midpoint``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    length_power: float = 0.3
    midpoint: float = 0.8
    steepness: float = 3.0

    def score(self, text: str | None) -> float:
        """Return a toxicity score from 0 to 1. Text with no matches, including null or empty text, scores 0."""
        evidence, num_words = self.evidence(text)
        if evidence <= 0:
            return 0.0
        return _logistic(
            self.steepness
            * math.log(evidence / num_words**self.length_power / self.midpoint)
        )

    def evidence(self, text: str | None) -> tuple[float, int]:
        """Return the text's evidence (sum of matched weights) and word count."""
        words = normalize_words(text)
        padded = f" {' '.join(words)} "
        max_weights = {}
        excluded_offsets = set()
        for end, (length, weight) in (
            self._automaton.iter(padded) if self._automaton else ()
        ):
            start = end + 1 - length
            if padded.startswith(" ", end + 1):
                continue
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                max_weights[start] = max(weight, max_weights.get(start, 0))
        weight_by_bigram = {
            padded[
                padded.rfind(" ", 0, start) + 1 : padded.find(" ", start + 1)
            ]: weight
            for start, weight in sorted(max_weights.items(), key=lambda match: match[1])
            if start not in excluded_offsets
        }
        return sum(weight_by_bigram.values()), len(words)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        sorted_terms = sorted(self.weights.items(), key=lambda entry: entry[1])
        for term, weight in [*sorted_terms, *dict.fromkeys(self.exceptions).items()]:
            if words := normalize_words(term):
                pattern = f" {' '.join(words)}{'' if term.endswith('*') else ' '}"
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton


def toxicity_score(
    spark: SparkSession, lexicon: Lexicon, text: Column | str = "text"
) -> Column:
    """Return a column with the :meth:`Lexicon.score` of each full text.

    The score depends only on the text column, so duplicate rows get the same score.
    """
    score_udf = make_text_udf(
        spark,
        lambda texts: pa.array(map(lexicon.score, _decode_texts(texts)), pa.float64()),
        "double",
    )
    return score_udf(text)


class _TermStats(NamedTuple):
    """A term's document frequency per label and its prior odds of indicating toxicity."""

    toxic: int
    clean: int
    support_per_document: float
    prior_odds: float

    def weight(self, base_rate: float) -> float:
        """Return the term's log lift in toxic text, scaled by the posterior probability that it indicates toxicity.

        ``base_rate`` is the fraction of a term's occurrences expected in toxic documents under the null hypothesis.
        """
        support = max(self.toxic, 0) * self.support_per_document
        clean = max(self.clean, 0)
        lift = support / (clean + 0.5) * (1 - base_rate) / base_rate
        if lift < _MIN_LIFT:
            return 0.0
        alt_log_lik = (
            math.lgamma(support + 1)
            + math.lgamma(clean + 1)
            - math.lgamma(support + clean + 2)
        )
        null_log_lik = support * math.log(base_rate) + clean * math.log1p(-base_rate)
        return _logistic(
            math.log(self.prior_odds) + alt_log_lik - null_log_lik
        ) * math.log(lift)


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    seeds: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
    max_labels: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn toxic words and stems from ``documents`` and their ``labels`` (``doc_id``, ``toxic``; 1 is toxic).

    Trains on at most ``max_labels`` labelled ids, sampled by hash, and evaluates at most ``max_terms``
    candidates. Label rows with a null are ignored, and an id with conflicting labels is toxic. Without labels,
    the lexicon contains only the ``seeds``.

    Near-duplicates of one toxic document would make all its rare words look toxic, so a term's support is
    based on its number of distinct contexts in toxic documents instead of its raw count.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.isnotnull("toxic"))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    sample = eager_checkpoint(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )
    labelled = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
    )
    with staged(labelled.distinct(), "labelled") as examples:
        terms, base_rate = _candidate_terms(
            examples, {" ".join(normalize_words(seed)) for seed in seeds}, max_terms
        )

        def build_lexicon(toxic_held_out: int, clean_held_out: int) -> Lexicon:
            adjusted = {
                term: stats._replace(
                    toxic=stats.toxic - toxic_held_out,
                    clean=stats.clean - clean_held_out,
                )
                for term, stats in terms.items()
            }
            weights = {
                term: weight
                for term, stats in adjusted.items()
                if (weight := stats.weight(base_rate)) >= _MIN_WEIGHT
            }
            return Lexicon(weights, tuple(exceptions))

        return _calibrate_lexicon(
            build_lexicon(0, 0),
            examples,
            {True: build_lexicon(1, 0), False: build_lexicon(0, 1)},
        )


def _logistic(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )


def _stems(words: Collection[str]) -> set[str]:
    stems = set()
    for length in _STEM_LENGTHS:
        words = [word for word in words if len(word) > length]
        stems.update([f"{word[:length]}*" for word in words])
    return stems


def _candidate_terms(
    examples: DataFrame, seeds: set[str], max_terms: int
) -> tuple[dict[str, _TermStats], float]:
    """Return stats for the seeds and the terms most associated with toxicity, and the base rate over all terms."""
    batch_counts = map_texts(
        examples,
        _count_terms,
        "term string, toxic long, clean long",
        _COUNTING_BATCH_BYTES,
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    with staged(batch_counts.groupBy("term").agg(*sums), "terms") as counts:
        vocab_size, toxic, clean = counts.agg(F.count("*"), *sums).first()
        base_rate = (toxic + 1) / (toxic + clean + 10)
        doc_freq = F.col("toxic") + F.col("clean")
        is_seed = F.col("term").isin(seeds)
        residual = (F.col("toxic") - base_rate * doc_freq) / F.sqrt(doc_freq)
        ranked = counts.filter(is_seed | (F.col("toxic") > 1) & (residual > 1)).orderBy(
            ~is_seed, -residual, "term"
        )
        candidates = {
            row.term: (row.toxic, row.clean)
            for row in ranked.limit(max_terms).collect()
        }
    context_counts = _count_contexts(examples.filter("toxic"), set(candidates))
    term_stats = {}
    for term, (toxic, clean) in sorted(
        (dict.fromkeys(seeds, (0, 0)) | candidates).items()
    ):
        if term in seeds:
            term_stats[term] = _TermStats(toxic + _SEED_DOCUMENTS, clean, 1, 1)
        else:
            support = min(context_counts[term] / toxic, _SUPPORT_PER_SOURCE)
            term_stats[term] = _TermStats(
                toxic, clean, support, min(_EXPECTED_TERMS / vocab_size, 0.01)
            )
    return term_stats, base_rate


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count the toxic and clean documents in a batch that contain each word and stem."""
    counts = {True: Counter(), False: Counter()}
    for text, toxic in zip(_decode_texts(batch["text"]), batch["toxic"].to_pylist()):
        words = set(normalize_words(text))
        counts[toxic].update(words | _stems(words))
    terms = list(counts[True].keys() | counts[False].keys())
    toxic, clean = (
        pa.array([counts[label].get(term, 0) for term in terms], pa.int64())
        for label in (True, False)
    )
    return pa.record_batch(
        {"term": pa.array(terms, pa.string()), "toxic": toxic, "clean": clean}
    )


def _count_contexts(toxic_examples: DataFrame, terms: set[str]) -> dict[str, int]:
    """Count each term's contexts from its distinct previous words, next words and, for stems, word forms."""
    columns = ["term", "word", "previous", "next"]

    def extract_contexts(batch: pa.RecordBatch) -> pa.RecordBatch:
        contexts = set()
        match_terms = cache(lambda word: terms & {word, *_stems([word])})
        for text in _decode_texts(batch["text"]):
            words = normalize_words(text)
            for word, prev_word, next_word in zip(
                words, ["", *words], [*words[1:], ""]
            ):
                for term in match_terms(word):
                    contexts.add((term, word, prev_word, next_word))
        return pa.record_batch(
            [
                pa.array([context[i] for context in contexts], pa.string())
                for i in range(4)
            ],
            columns,
        )

    stem_cap = F.when(
        F.col("term").endswith("*"),
        (F.count_distinct("word") - 1) * _SUPPORT_PER_SOURCE,
    )
    context_count = F.least(
        F.count_distinct("previous"), F.count_distinct("next"), stem_cap
    )
    contexts_df = map_texts(
        toxic_examples,
        extract_contexts,
        ", ".join(f"{name} string" for name in columns),
    )
    return dict(contexts_df.groupBy("term").agg(context_count).collect())


def _calibrate_lexicon(
    lexicon: Lexicon, examples: DataFrame, loo_lexicons: Mapping[bool, Lexicon]
) -> Lexicon:
    """Fit length power, midpoint and steepness by logistic regression, regularized toward their current values.

    Each example's evidence comes from the leave-one-out lexicon for its label in ``loo_lexicons``.
    """

    def compute_evidence(batch: pa.RecordBatch) -> pa.RecordBatch:
        labelled = zip(_decode_texts(batch["text"]), batch["toxic"].to_pylist())
        evidence, num_words = np.array(
            [loo_lexicons[toxic].evidence(text) for text, toxic in labelled], np.float64
        ).T
        return pa.record_batch(
            {"toxic": batch["toxic"], "evidence": evidence, "words": num_words}
        )

    scored = map_texts(
        examples, compute_evidence, "toxic boolean, evidence double, words double"
    ).filter("evidence > 0")
    bins = scored.groupBy(F.round(F.log("evidence"), 1), F.round(-F.log("words"), 1))
    bins = np.array(
        sorted(bins.agg(F.lit(-1), F.count_if("toxic"), F.count("*")).collect())
    ).reshape(-1, 5)
    features = bins[:, :3]
    toxic = bins[:, 3]
    total = bins[:, 4]
    coefs = prior_coefs = lexicon.steepness * np.array(
        [1, lexicon.length_power, math.log(lexicon.midpoint)]
    )
    # The logistic function's slope is at most 1/4, which bounds the Hessian, so these steps never overshoot.
    inv_hessian_bound = np.linalg.inv(features.T * total @ features / 4 + np.eye(3))
    for _ in range(2000):
        expected = total * (1 + np.tanh(features @ coefs / 2)) / 2
        coefs = coefs + inv_hessian_bound @ (
            features.T @ (toxic - expected) + prior_coefs - coefs
        )
    steepness, length_coef, offset = coefs.tolist()
    if steepness < 0.1:
        return lexicon
    return replace(
        lexicon,
        length_power=length_coef / steepness,
        midpoint=math.exp(offset / steepness),
        steepness=steepness,
    )
