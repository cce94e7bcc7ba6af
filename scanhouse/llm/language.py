"""Language identification for web pages by Bayesian fusion of four signals.

    P(language | page) ∝ P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from byte trigrams. The confusion matrix of declared versus actual language is
estimated from the corpus. The host prior is the language distribution of the host's other pages, smoothed
towards that of its domain, which is in turn smoothed towards that of its suffix. Country-code suffixes start with a
prior favouring the country's languages. The text likelihood dominates for long texts; the other signals
disambiguate short or mixed-language ones.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.addresses import COMPOUND_SUFFIXES, domain_levels
from scanhouse.llm.arrays import flatten_bytes, matrix_column, segment_sums
from scanhouse.llm.relational import LookupTable
from scanhouse.llm.tasks import map_texts, make_text_udf
from scanhouse.runtime import materialize

UNDETERMINED = "und"

# The main languages for each country-code suffix.
SUFFIX_LANGUAGES = {
    **dict.fromkeys(("au", "ie", "nz", "uk", "us"), ("en",)),
    **dict.fromkeys(("ar", "cl", "es", "mx"), ("es",)),
    **dict.fromkeys(("at", "de"), ("de",)),
    **dict.fromkeys(("br", "pt"), ("pt",)),
    **{
        country: (country,)
        for country in ("fi", "fr", "hu", "it", "nl", "pl", "ro", "ru", "tr")
    },
    **{"be": ("nl", "fr"), "ca": ("en", "fr"), "ch": ("de", "fr", "it")},
    **{
        "cn": ("zh",),
        "cz": ("cs",),
        "gr": ("el",),
        "jp": ("ja",),
        "kr": ("ko",),
        "se": ("sv",),
        "ua": ("uk",),
    },
}

_BUCKET_BITS = 16
_UNSEEN_PROBABILITY_MASS = 0.1
# Each byte appears in three trigrams, so they are strongly correlated and must be down-weighted.
_TRIGRAM_WEIGHT = 1 / 3
_COUNTRY_SHARE = 0.7
_MARKUP_TRUST, _MARKUP_PRIOR_PAGES = 0.8, 10.0
_DOMAIN_LEVELS = ("suffix", "domain", "host")

_LETTER_LOOKUP = np.zeros(256, np.uint8)
_LETTER_LOOKUP[ord("a") : ord("z") + 1], _LETTER_LOOKUP[0x80:] = np.arange(
    ord("a"), ord("z") + 1
), np.arange(0x80, 0x100)


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios for each language and hashed trigram, relative to a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text and one column per language, plus a final all-zero column for ``und``."""
        buckets, counts = _hash_trigrams(texts)
        columns = [
            segment_sums(ratios[buckets], counts, np.float64)
            for ratios in self.log_ratios
        ]
        return np.column_stack([*columns, np.zeros(len(texts))]) * _TRIGRAM_WEIGHT


def fit_text_model(documents: DataFrame, max_languages: int = 200) -> TextModel:
    """Fit a trigram model on ``documents`` (``text``, ``lang``), skipping unlabelled rows.

    The model has a fixed size per language. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labelled = documents.filter(F.col("lang") != UNDETERMINED).select("lang", "text")
    languages = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")

    def count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets, lengths = _hash_trigrams(batch["text"])
        language_indices = (
            pc.index_in(batch["lang"], pa.array(languages, batch["lang"].type))
            .to_numpy()
            .astype(np.int64)
        )
        counts = np.bincount(
            np.repeat(language_indices << _BUCKET_BITS, lengths) + buckets
        )
        return pa.record_batch(
            {"cell": (cells := np.flatnonzero(counts)), "uses": counts[cells]}
        )

    cell_counts = (
        map_texts(labelled, count_trigrams, "cell long, uses long")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    counts.ravel()[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    ratios = (1 - _UNSEEN_PROBABILITY_MASS) * probs * (
        1 << _BUCKET_BITS
    ) + _UNSEEN_PROBABILITY_MASS
    return TextModel(tuple(languages), np.log(ratios).astype(np.float32))


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    *,
    prior_pages: float = 5.0,
    suffix_languages: Mapping[str, Sequence[str]] = SUFFIX_LANGUAGES,
    compound_suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Predict the most likely language of each row in ``pages`` (``key``, ``text``, ``declared``, ``host``).

    Returns ``key``, ``language``, its posterior ``confidence``, ``text_language`` (the text-only prediction),
    ``declared`` and ``host``. ``prior_pages`` is the pseudo-count given to the parent level's prior when smoothing.

    Text that matches no language is labelled ``und``. Text that is null or has no letters gets a null
    ``text_language`` and is classified from the other signals. Null or unknown declarations are ignored, and null
    hosts share one prior. Ties resolve to ``und``, then to the first language. Every row is classified and contributes
    to the priors, including duplicates and rows with a null key. Other columns are ignored.
    """
    spark = pages.sparkSession
    labels = [*model.languages, UNDETERMINED]
    broadcast_model = spark.sparkContext.broadcast(model)
    likelihood_udf = make_text_udf(
        spark,
        lambda texts: matrix_column(broadcast_model.value.log_likelihoods(texts)),
        "array<double>",
    )
    evidence = pages.select(
        "key",
        "declared",
        F.coalesce("host", F.lit("")).alias("host"),
        likelihood_udf("text").alias("text"),
    )
    evidence = materialize(
        evidence.withColumns(domain_levels("host", compound_suffixes)),
        "language-evidence",
    )

    global_prior, markup_scores = _declaration_likelihoods(evidence, model.languages)
    evidence = evidence.withColumn(
        "own", F.zip_with("text", markup_scores, lambda text, declared: text + declared)
    )
    evidence = _with_softmax(evidence, "own", "vote")
    host_priors = _host_priors(
        evidence,
        _suffix_prior(global_prior, labels, suffix_languages),
        len(labels),
        prior_pages,
    )

    sibling_votes = F.zip_with(
        "votes",
        "vote",
        lambda host_votes, page_vote: F.greatest(host_votes - page_vote, F.lit(0.0)),
    )
    log_prior = F.zip_with(
        sibling_votes, "prior", lambda votes, prob: F.log(votes + prior_pages * prob)
    )
    fused = host_priors.join(evidence, "key").withColumn(
        "fused", F.zip_with("own", log_prior, lambda page, host: page + host)
    )
    return _with_softmax(fused, "fused", "posterior").select(
        "key",
        _most_likely_language("fused", labels).alias("language"),
        F.array_max("posterior").alias("confidence"),
        F.when(
            F.exists("text", lambda value: value != 0),
            _most_likely_language("text", labels),
        ).alias("text_language"),
        "declared",
        "host",
    )


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, comments, entities, scripts, styles, navigation and footers from HTML."""
    boilerplate_pattern = (
        r"<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    return F.regexp_replace(
        html, rf"(?is){boilerplate_pattern}|<[^<>]*>|&#?\w{{1,10}};", " "
    )


def declared_language(html: Column | str) -> Column:
    """Extract the primary language from ``<html lang>``, falling back to a ``content-language`` tag, then null."""
    code_pattern = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    tag_patterns = (
        r"<html\b[^<>]*?[\s:]lang",
        r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent",
    )
    return F.lower(
        F.coalesce(
            *(
                F.nullif(
                    F.regexp_extract(html, f"(?i){tag}{code_pattern}", 1), F.lit("")
                )
                for tag in tag_patterns
            )
        )
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and the number of trigrams per text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    letters = _LETTER_LOOKUP[data]
    prev_bytes = np.append(np.uint8(0), letters)
    next_bytes = np.append(letters, np.uint8(0))
    prev_bytes[offsets] = next_bytes[offsets] = 0
    trigrams = (
        prev_bytes[:-1].astype(np.uint32) << 16
        | letters.astype(np.uint32) << 8
        | next_bytes[1:]
    )
    is_letter = letters > 0
    buckets = trigrams[is_letter] * np.uint32(0x9E3779B1) >> np.uint32(
        32 - _BUCKET_BITS
    )
    return buckets.astype(np.intp), segment_sums(is_letter, np.diff(offsets), np.int64)


def _with_softmax(df: DataFrame, logits_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the softmax of the array column ``logits_col``."""
    return (
        df.withColumn("top", F.array_max(logits_col))
        .withColumn(
            output_col,
            F.transform(logits_col, lambda value: F.exp(value - F.col("top"))),
        )
        .withColumn("top", _array_sum(output_col))
        .withColumn(
            output_col, F.transform(output_col, lambda value: value / F.col("top"))
        )
        .drop("top")
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _elementwise_sum(array_col: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(array_col)[i]) for i in range(size)))


def _most_likely_language(scores_col: str, labels: list[str]) -> Column:
    best_label = F.element_at(
        F.lit(labels), F.array_position(scores_col, F.array_max(scores_col)).cast("int")
    )
    return F.when(
        F.element_at(scores_col, -1) == F.array_max(scores_col), UNDETERMINED
    ).otherwise(best_label)


def _declaration_likelihoods(
    evidence: DataFrame, languages: Sequence[str]
) -> tuple[np.ndarray, Column]:
    """Estimate the global language prior and each row's log P(declared | language) from the text scores."""
    size = len(languages) + 1
    declared_index = F.coalesce(
        F.array_position(
            F.lit(list(languages)).cast("array<string>"), F.col("declared")
        ),
        F.lit(0),
    )
    votes = np.zeros((size, size))
    for declared, row in (
        _with_softmax(evidence, "text", "vote")
        .groupBy(declared_index)
        .agg(_elementwise_sum("vote", size))
        .collect()
    ):
        votes[declared] = row
    global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + size)
    confusion_prior = (
        _MARKUP_TRUST * np.eye(size - 1, size) + (1 - _MARKUP_TRUST) / size
    )
    confusion = votes[1:] + _MARKUP_PRIOR_PAGES * confusion_prior
    log_likelihoods = np.vstack(
        [np.zeros(size), np.log(confusion / confusion.sum(axis=0))]
    )
    return (
        global_prior,
        F.from_json(F.lit(str(log_likelihoods.tolist())), "array<array<double>>")[
            declared_index
        ],
    )


def _suffix_prior(
    global_prior: np.ndarray,
    labels: list[str],
    suffix_languages: Mapping[str, Sequence[str]],
) -> Column:
    """Return the prior language distribution for each row's domain suffix."""
    cases = []
    for country, languages in suffix_languages.items():
        if (is_country_language := np.isin(labels, languages)).any():
            probs = (
                _COUNTRY_SHARE * is_country_language / is_country_language.sum()
                + (1 - _COUNTRY_SHARE) * global_prior
            )
            cases.append(
                F.when(
                    F.substring_index("suffix", ".", -1) == country,
                    F.lit(probs.tolist()),
                )
            )
    return F.coalesce(*cases, F.lit(global_prior.tolist()))


def _host_priors(
    evidence: DataFrame, suffix_prior: Column, size: int, prior_pages: float
) -> LookupTable:
    """Build a lookup of each host's ``votes`` and its ``prior`` from the domain and suffix, excluding those votes."""
    hosts = materialize(
        evidence.groupBy(*_DOMAIN_LEVELS).agg(
            _elementwise_sum("vote", size).alias("votes")
        ),
        "language-hosts",
    )
    level = (
        hosts.groupBy("suffix")
        .agg(_elementwise_sum("votes", size).alias("votes"))
        .withColumn("prior", suffix_prior)
    )
    domains = hosts.groupBy("suffix", "domain").agg(
        _elementwise_sum("votes", size).alias("votes")
    )
    for depth, children in enumerate([domains, hosts], start=1):
        parents = LookupTable(
            level.withColumnRenamed("votes", "family"), *_DOMAIN_LEVELS[:depth]
        )
        sibling_votes = F.zip_with(
            "family",
            "votes",
            lambda parent, child: F.greatest(parent - child, F.lit(0.0)),
        )
        smoothed = F.zip_with(
            sibling_votes,
            "prior",
            lambda votes, prob: F.log(votes + prior_pages * prob),
        )
        level = parents.join(children, _DOMAIN_LEVELS[depth]).withColumn(
            "family", smoothed
        )
        level = _with_softmax(level, "family", "prior").drop("family")
    return LookupTable(level.select("host", "votes", "prior"), "host")
