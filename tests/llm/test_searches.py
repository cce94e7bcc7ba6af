from itertools import product

import numpy as np
import pytest

from scanhouse.llm import queries, statements
from scanhouse.llm.curve_search import search_curves
from scanhouse.llm.hamming_search import search_codes, sign_codes
from scanhouse.llm.hilbert import hilbert_index
from tests.llm.corpus import read_rows, table
from tests.support import assert_matches_sql, values

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [float("-inf"), 1.0],
]


def vectors(spark, rows):
    return table(
        spark,
        "embeddings",
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
    )


def recall(results, matrix, query_ids, k):
    """Return recall@k against brute-force search. Also assert each query's row count, order and scores."""
    matrix, hits = matrix.astype(np.float64), 0
    for query_id in query_ids:
        scores, query_rows = (matrix * matrix[query_id]).sum(axis=1), [
            row for row in results if row[0] == query_id
        ]
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        assert [row[1] for row in query_rows] == list(
            range(1, k + 1)
        ) and query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == pytest.approx(
            [scores[row[2]] for row in query_rows], rel=1e-12
        )
        hits += len({row[2] for row in query_rows}.intersection(exact_top_k))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))

    indices = hilbert_index(cells, bits)

    assert sorted(indices) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1)) == {1}


def test_low_rank_vectors_need_only_narrow_window_despite_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(6000, 4)) @ rng.normal(size=(4, 32))
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix.tolist()))

    result = search_curves(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        cell_rows=64,
        calibration_queries=100,
    )

    assert recall(values(result.neighbours), matrix, range(0, 6000, 20), 10) >= 0.9
    assert result.recall >= 0.97 and result.window < 100


def test_curve_search_ranks_by_inner_product_not_distance(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 6)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    vectors_df = vectors(spark, enumerate(matrix.tolist()))

    result = search_curves(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), 5, calibration_queries=100
    )

    assert recall(values(result.neighbours), matrix, range(0, 1500, 5), 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (1, [-1.0, 0.0]),
        (1, [9.0, 9.0]),
    ]
    df = vectors(
        spark,
        [
            *valid,
            (None, [5.0, 5.0]),
            (9, [1.0] * 9),
            *enumerate(INVALID_VECTORS, start=10),
        ],
    )
    query_df = df.filter("vec_id = 0 OR vec_id >= 9")

    assert values(search_curves(df, query_df, 20).neighbours) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert values(search_codes(sign_codes(df), sign_codes(query_df), 20)) == [
        (0, 1, 2, 0),
        (0, 2, 1, 1),
        (0, 3, 3, 1),
    ]


def test_single_vector_has_no_neighbours(spark):
    df = vectors(spark, [(0, [1.0])])

    assert search_curves(df, df, 3).neighbours.count() == 0
    assert search_codes(sign_codes(df), sign_codes(df), 3).count() == 0


@pytest.mark.parametrize(("length", "cell_rows"), [(3, 16), (17, 4096)])
def test_hamming_search_is_exact_with_duplicate_and_near_duplicate_codes(
    spark, length, cell_rows
):
    codes = np.random.default_rng(length).integers(0, 256, (900, length), np.uint8)
    codes[::3], codes[1::3, 1:] = codes[0], codes[1, 1:]
    codes_df = spark.createDataFrame(
        [(vec_id, code.tobytes()) for vec_id, code in enumerate(codes)],
        "vec_id long, code binary",
    )

    actual = values(
        search_codes(
            codes_df, codes_df.filter("vec_id % 7 = 0"), 6, cell_rows=cell_rows
        )
    )

    expected = []
    for query_id in range(0, 900, 7):
        distances = np.bitwise_count(codes ^ codes[query_id]).sum(axis=1)
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:6]
        expected += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(exact_top_k, start=1)
        ]
    assert actual == expected


def test_nearest_vectors_has_high_recall_on_sample(spark, large_sample_dir):
    rows = sorted(
        read_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )

    results = values(queries.nearest_vectors(spark, large_sample_dir))

    assert (
        recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )


def test_nearest_codes_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_codes(spark, sample_dir), sample_dir, statements.NEAREST_CODES
    )
