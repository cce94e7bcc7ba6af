import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scanhouse.llm import queries, statements
from scanhouse.llm.lsh_forest import LSHForest
from scanhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from scanhouse.llm.shingles import shingle_sets
from scanhouse.runtime import session_settings
from tests.llm.corpus import (
    make_document,
    make_edge_case_documents,
    generate_text,
    table,
    disable_broadcasts,
    tokenize_words,
)
from tests.support import assert_matches_sql, sort_rows, values

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_duplicate_groups(rows, width):
    def make_shingles(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    doc_shingles = [
        (row["doc_id"], make_shingles(tokenize_words(row["text"]))) for row in rows
    ]
    groups = {doc_id: {doc_id} for doc_id, _ in doc_shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [entry for entry in doc_shingles if entry[0] is not None and entry[1]], 2
    ):
        if id_b not in groups[id_a] and 9 * len(shingles_a & shingles_b) >= 4 * (
            len(shingles_a) + len(shingles_b)
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return sort_rows(
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, shingles in doc_shingles
    )


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def mutate_text(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowds():
    """Return dense clusters: exact and near duplicates, a star (leaves match only the center), a chain, and a shared passage."""
    texts = [
        *[generate_text("same", 60)] * 60,
        *(
            mutate_text(
                make_numbered_words("close", 0, 100), seed, 1 + 9 * (seed % 20 == 0)
            )
            for seed in range(120)
        ),
        *(
            mutate_text(make_numbered_words("star", 0, 100), seed, 5)
            for seed in range(150)
        ),
        make_numbered_words("star", 0, 100),
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 400, 10)
        ),
        *(
            f"{make_numbered_words('passage', 0, 80)} {make_numbered_words(f'own{seed}x', 0, 8 + seed % 30)}"
            for seed in range(150)
        ),
    ]
    doc_ids = random.Random(0).sample(range(1000, 9000), len(texts))
    return [make_document(doc_id, text) for doc_id, text in zip(doc_ids, texts)]


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        make_numbered_words(f"w{pair}x", start, start + 90)
        for pair in range(200)
        for start in (0, 10)
    ]

    signatures = shingle_sets(pa.array(texts), 1).signatures(256)

    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert jaccard_estimates.std() == pytest.approx((0.8 * 0.2 / 256) ** 0.5, rel=0.2)


def test_lsh_forest_splits_only_dense_buckets(spark):
    sparse_paths = [0x1111111100000000 | label << 24 for label in (1, 2, 3)]
    dense_paths = [0x2222222200000000 | label << 24 for label in (1, 1, 1, 2, 2, 2, 3)]
    sketches = [0, 255, 0, *(0, 255, 0), *(255, 0, 255), 255]
    rows = [
        (node, 100, [path], bytes([sketches[node]]))
        for node, path in enumerate(sparse_paths + dense_paths)
    ]
    signatures_df = spark.createDataFrame(
        rows, "node long, size long, paths array<long>, sketch binary"
    )

    assert set(
        values(LSHForest(trees=1, region_size=4).candidates(signatures_df, 0.8))
    ) == {(0, 2), (3, 5), (6, 8), (6, 9)}


def test_documents_at_similarity_threshold_join_dense_cluster(spark):
    def make_cluster(cluster_id):
        base_text = make_numbered_words(f"{cluster_id}w", 0, 81)
        borderline_texts = (
            f"{base_text} {make_numbered_words(f'{cluster_id}f{i}x', 0, 20)}"
            for i in range(5)
        )
        return [
            base_text,
            *(f"{base_text} {cluster_id}c{i}" for i in range(24)),
            *borderline_texts,
        ]

    rows = [
        make_document(30 * cluster_id + i, text)
        for cluster_id in range(300)
        for i, text in enumerate(make_cluster(cluster_id))
    ]

    groups_df = find_near_duplicates(table(spark, "documents", rows), shingle_words=2)

    assert values(groups_df, "doc_id", "component_id") == [
        (doc_id, doc_id // 30 * 30) for doc_id in range(9000)
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_matches_brute_force_on_edge_cases_and_at_exact_threshold(spark, width):
    rows = make_edge_case_documents() + [
        make_document(200, "one"),
        make_document(201, generate_text("long", 29_000).upper()),
        make_document(202, generate_text("second", 40)),
        make_document(203, generate_text("nameless", 30)),
        *(
            make_document(
                210 + i, make_numbered_words("edge", 0, n_shingles + width - 1)
            )
            for i, n_shingles in enumerate([100, 80, 63])
        ),
    ]

    actual = values(
        find_near_duplicates(table(spark, "documents", rows), shingle_words=width),
        *COLUMNS,
    )

    assert actual == brute_force_duplicate_groups(rows, width)
    assert [row[2] for row in actual if (row[0] or 0) >= 200] == [
        103,
        105,
        108,
        203,
        210,
        210,
        212,
    ]


def test_matches_brute_force_on_dense_clusters(spark, crowds):
    groups_df = find_near_duplicates(table(spark, "documents", crowds), shingle_words=2)

    assert values(groups_df, *COLUMNS) == brute_force_duplicate_groups(crowds, 2)


def test_groups_are_unchanged_with_small_tiles_batches_and_partitions(spark, crowds):
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }

    with disable_broadcasts(spark), session_settings(spark, settings):
        groups_df = find_near_duplicates(
            table(spark, "documents", crowds),
            shingle_words=2,
            tile_shingles=2000,
            task_links=500,
        )
        assert values(groups_df, *COLUMNS) == brute_force_duplicate_groups(crowds, 2)


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = make_edge_case_documents() + [
        make_document(200, generate_text("twice", 30)),
        make_document(-1, mutate_text(generate_text(39, 512), 0, 2)),
    ]
    documents_df = table(spark, "documents", rows)

    deduplicated_df = drop_near_duplicates(documents_df)

    assert deduplicated_df.dtypes == documents_df.dtypes and set(
        values(deduplicated_df)
    ) <= set(values(documents_df))
    expected_ids = np.setdiff1d(
        [row["doc_id"] for row in rows if row["doc_id"] is not None], [39, 200]
    )
    assert values(deduplicated_df, "doc_id") == [None, None, *expected_ids]


def test_sample_groups_match_reference_sql(spark, sample_dir):
    groups_df = queries.near_duplicate_groups(spark, sample_dir)

    assert_matches_sql(groups_df, sample_dir, statements.NEAR_DUPLICATE_GROUPS)
    assert not all(values(groups_df, "kept"))
