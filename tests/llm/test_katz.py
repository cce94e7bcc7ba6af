import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from scanhouse.llm import queries
from scanhouse.llm.katz import COUNT_UNIT, KatzModel, good_turing_discounts
from scanhouse.llm.packed import PART_SCHEMA, Shards, pack, unpack_all
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    tokenize_words,
)
from tests.support import sort_rows, values

START, END = " start", " end"


class ReferenceKatz:
    """Reference Katz backoff model that computes each backoff weight by summing probabilities directly."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.following[context[start:]][word] += 1
        counts_of_counts_by_order = [Counter() for _ in range(order)]
        for context, counts in self.following.items():
            counts_of_counts_by_order[len(context)].update(counts.values())
        self.deductions = [
            good_turing_discounts([histogram[count] for count in range(7)])
            for histogram in counts_of_counts_by_order
        ]
        self.total, self.weight = cache(
            lambda context: self.following[context].total()
        ), cache(self.weight)

    def events(self, text):
        tokens = [*[START] * (self.order - 1), *tokenize_words(text), END]
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def probability(self, context, word):
        if count := self.following[context].get(word):
            return (
                count - self.deductions[len(context)][min(count, 6)] / COUNT_UNIT
            ) / self.total(context)
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.following[()]) + 1)
        )
        return self.weight(context) * lower_order_prob

    def weight(self, context):
        seen_words = self.following[context]
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_words)
            if context
            else 0
        )
        return (
            1 - math.fsum(self.probability(context, word) for word in seen_words)
        ) / (1 - lower_order_mass)

    def row(self, text):
        counts = [self.following[()][word] for _, word in self.events(text)]
        unigram_log_prob = sum(
            math.log10(
                (count + 0.1) / (self.total(()) + 0.1 * (len(self.following[()]) + 1))
            )
            for count in counts
        )
        log_prob = sum(
            math.log10(self.probability(*ngram)) for ngram in self.events(text)
        )
        return len(counts), sum(map(bool, counts)), unigram_log_prob, log_prob


def assert_close(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        assert actual_row[:-2] == expected_row[:-2] and actual_row[
            -2:
        ] == pytest.approx(expected_row[-2:], rel=1e-9)


def test_discounts_match_good_turing_and_sum_to_singleton_mass():
    counts_of_counts = [0, 138741, 25413, 10531, 5997, 3565, 2486]
    discounts = good_turing_discounts(counts_of_counts)

    cutoff_correction = 6 * 2486 / 138741
    assert 1 - discounts[1] / COUNT_UNIT == pytest.approx(
        (2 * 25413 / 138741 - cutoff_correction) / (1 - cutoff_correction), abs=0.002
    )
    total_discount = sum(
        counts_of_counts[count] * discounts[count] for count in range(6)
    )
    assert total_discount / COUNT_UNIT == pytest.approx(138741, rel=0.005)


@pytest.mark.parametrize(
    "spectrum", [[0] * 7, [0, 5, 0, 0, 0, 0, 0], [0, 1, 9, 9, 9, 9, 9]]
)
def test_degenerate_counts_fall_back_to_half_count_discount(spectrum):
    assert good_turing_discounts(spectrum) == [0, *[COUNT_UNIT // 2] * 5, 1]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_edge_case_scores_match_reference_model(spark, tmp_path, order):
    rows = make_edge_case_documents() + [
        make_document(200, "never seen before"),
        make_document(201, "ba " * 9000),
    ]
    train_rows = rows[::2]
    fit_options = {"block_bytes": 20_000, "shard_tokens": 1000}

    KatzModel.fit(
        table(spark, "documents", train_rows), str(tmp_path), order=order, **fit_options
    )
    scores_df = KatzModel(spark, str(tmp_path)).score(
        table(spark, "documents", rows), block_bytes=30_000
    )

    reference = ReferenceKatz([row["text"] for row in train_rows], order)
    assert_close(
        values(scores_df),
        [(row["doc_id"], *reference.row(row["text"])) for row in rows],
    )
    vocab = list(reference.following[()])
    for context, _ in reference.events("ba ce never seen"):
        total_prob = math.fsum(
            reference.probability(context, word)
            for word in vocab + ["?"] * (len(vocab) + 1)
        )
        assert total_prob == pytest.approx(1, abs=1e-12)


def test_multi_stage_shuffle_preserves_scores(spark, tmp_path):
    rows = make_edge_case_documents() + [
        make_document(200, "never seen before"),
        make_document(201, "ba " * 9000),
    ]
    train_rows = rows[:40]
    fit_options = {"block_bytes": 5000, "shard_tokens": 1000, "fan_out": 4}

    model = KatzModel.fit(
        table(spark, "documents", train_rows), str(tmp_path), order=2, **fit_options
    )
    scores_df = model.score(
        table(spark, "documents", rows), block_bytes=10_000, fan_out=3
    )

    reference = ReferenceKatz([row["text"] for row in train_rows], 2)
    assert model.summary.shards > 3 * 3
    assert_close(
        values(scores_df),
        [(row["doc_id"], *reference.row(row["text"])) for row in rows],
    )


def test_shard_fan_in_and_fan_out_stay_bounded_with_many_partitions(spark):
    parts_df = spark.createDataFrame(
        [(part, pack([np.arange(5000)])) for part in range(100)], PART_SCHEMA
    )

    messages = (
        Shards(100, fan_out=10)
        .send(parts_df, lambda columns: (columns, [np.ones_like(columns[0])]), 1)
        .toArrow()
    )

    keys, counts = unpack_all(messages)
    assert np.bincount(keys, counts).tolist() == [100] * 5000
    for column in ("part", "sender"):
        assert max(Counter(messages[column].to_pylist()).values()) <= 10


def test_shuffled_and_out_of_vocabulary_words_lower_score(spark, tmp_path):
    sentences = [generate_text(seed, 8) for seed in range(30)]
    train_rows = [
        make_document(i, " ".join(random.Random(i).sample(sentences, 5)))
        for i in range(60)
    ]
    fluent_words = " ".join(sentences[:5]).split()
    variants = [
        fluent_words,
        random.Random(0).sample(fluent_words, len(fluent_words)),
        [f"{word}zz" for word in fluent_words],
    ]

    model = KatzModel.fit(table(spark, "documents", train_rows), str(tmp_path))
    scores = values(
        model.score(
            table(
                spark,
                "documents",
                [make_document(i, " ".join(words)) for i, words in enumerate(variants)],
            )
        )
    )

    assert scores[0][-1] > scores[1][-1] > scores[2][-1]


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark, tmp_path):
    model = KatzModel.fit(table(spark, "documents", []), str(tmp_path), order=2)

    assert values(
        model.score(table(spark, "documents", [make_document(1, "a b")]))
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert model.score(table(spark, "documents", [])).count() == 0


def test_sample_scores_match_reference_fit_on_training_folds(spark, sample_dir):
    rows = [
        (row["doc_id"], zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0, row["text"])
        for row in read_rows(sample_dir, "documents")
    ]
    reference = ReferenceKatz([text for _, held_out, text in rows if not held_out], 3)

    actual = values(queries.language_model_scores(spark, sample_dir))

    reference_scores = [
        (doc_id, held_out, reference.row(text)) for doc_id, held_out, text in rows
    ]
    assert_close(
        actual,
        [
            (doc_id, held_out, *row[:2], reference.total(()), *row[2:])
            for doc_id, held_out, row in reference_scores
        ],
    )
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
