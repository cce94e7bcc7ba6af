import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scanhouse.llm import mixing, queries
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    tokenize_words,
)
from tests.support import sort_rows, get_physical_plan, values


def compute_reference_targets(rows, weights, budget, max_epochs):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(tokenize_words(row["text"]))
    sources = sorted(word_counts, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = budget * word_counts.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in uncapped_weights
                if targets[source] > max_epochs * word_counts[source]
            ]
        ):
            return targets | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = max_epochs * word_counts[source]
            del uncapped_weights[source]


def assert_meets_targets(usage, rows, targets, max_epochs):
    sampled_word_counts = Counter()
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(
        (row["doc_id"], len(tokenize_words(row["text"]))) for row in rows
    )
    for row in usage:
        sampled_word_counts[row.source] += row.taken
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.size * (row.target // max(row.source_size, 1))
            <= row.taken
            <= max_epochs * row.size
        )
    assert sampled_word_counts == pytest.approx(targets, abs=0.501)


@pytest.fixture(scope="module")
def odd_rows():
    return make_edge_case_documents() + [
        make_document(300, None, source="empty"),
        make_document(301, generate_text(1, 640), source="Zürich"),
    ]


@pytest.fixture(scope="module")
def odd_mix(spark, odd_rows):
    return mixing.plan_mix(
        table(spark, "documents", odd_rows),
        (3, 1, 2),
        budget=1.1,
        block_words=32,
        shard_blocks=50,
    )


def test_each_source_meets_target_word_count(odd_rows, odd_mix):
    assert_meets_targets(
        odd_mix.usage().collect(),
        odd_rows,
        compute_reference_targets(odd_rows, (3, 1, 2), 1.1, 2),
        2,
    )


def test_shards_are_full_and_source_counts_have_multinomial_variance(odd_mix):
    block_sizes, block_sources = Counter(), {}
    for shard, slot, offset, size, source in values(
        odd_mix.spans, "shard", "slot", "offset", "n_words", "source"
    ):
        assert (
            offset == block_sizes[shard, slot]
            and block_sources.setdefault((shard, slot), source) == source
        )
        block_sizes[shard, slot] += size

    assert list(block_sizes) == [divmod(i, 50) for i in range(len(block_sizes))]
    assert max(block_sizes.values()) == 32 and sum(
        size < 32 for size in block_sizes.values()
    ) <= 2 * len(set(block_sources.values()))
    web_counts = [
        sum(block_sources[shard, slot] == "web" for slot in range(50))
        for shard in range(len(block_sizes) // 50)
    ]
    web_fraction = statistics.mean(web_counts) / 50
    assert (
        0.4
        < statistics.variance(web_counts) / (50 * web_fraction * (1 - web_fraction))
        < 2
    )


def test_mixed_corpus_contains_exactly_the_sampled_words(spark, odd_rows, odd_mix):
    documents_df = table(spark, "documents", odd_rows)
    original_texts = defaultdict(list)
    sampled_word_counts = Counter()
    for row in odd_rows:
        original_texts[row["doc_id"]].append(row["text"] or "")

    mixed_df = odd_mix.apply(documents_df)

    assert mixed_df.dtypes == documents_df.dtypes
    for row in mixed_df.collect():
        assert any(row.text in text for text in original_texts[row.doc_id])
        assert (row.n_chars, row.part) == (len(row.text), "extra")
        sampled_word_counts[row.doc_id] += len(tokenize_words(row.text))
    assert sampled_word_counts == Counter(
        dict(odd_mix.usage().groupBy("doc_id").sum("taken").collect())
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, odd_rows, odd_mix):
    documents_df = table(spark, "documents", odd_rows[::-1], partitions=5)

    repartitioned_mix = mixing.plan_mix(
        documents_df, (3, 1, 2), budget=1.1, block_words=32, shard_blocks=50
    )

    assert values(repartitioned_mix.spans.drop("row_id", "key")) == values(
        odd_mix.spans.drop("row_id", "key")
    )


def test_named_weights_exclude_unlisted_sources_and_max_epochs_caps_budget(spark):
    rows = [
        make_document(i, generate_text(i, 100), source=source)
        for i, source in enumerate(["a", "b", None])
    ]

    mix = mixing.plan_mix(
        table(spark, "documents", rows), {"a": 0.9, None: 0.1}, budget=10, max_epochs=3
    )

    assert values(mix.usage(), "doc_id", "taken") == [(0, 300), (1, 0), (2, 300)]


def test_plan_mix_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="more than 2 sources"):
        mixing.plan_mix(
            table(spark, "documents", make_edge_case_documents()), [1], max_sources=2
        )


def test_permute_index_produces_key_dependent_permutation(spark):
    indices_df = spark.range(1, 40).select(
        F.col("id").alias("size"), F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permutation_exprs = (
        F.collect_list(mixing.permute_index(F.col("col"), F.col("size"), F.lit(key)))
        for key in (1, 2)
    )

    for size, permutation_a, permutation_b in (
        indices_df.groupBy("size").agg(*permutation_exprs).collect()
    ):
        assert sorted(permutation_a) == sorted(permutation_b) == list(range(size))
        assert size < 8 or sorted(permutation_a) != permutation_a != permutation_b


def test_sample_mix_meets_targets_without_python_udfs_or_cross_joins(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    usage_df = queries.source_mix(spark, sample_dir)

    assert_meets_targets(
        usage_df.collect(), rows, compute_reference_targets(rows, (3, 1, 2), 1.5, 2), 2
    )
    assert not any(
        operator in get_physical_plan(usage_df)
        for operator in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
