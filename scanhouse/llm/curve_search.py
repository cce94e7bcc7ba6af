"""Approximate maximum inner product search using shifted Hilbert curves (after Liao, Lopez and Leutenegger, 2001).

Spark sorts indexed vectors and queries together along each curve. A query's candidates are the indexed vectors
in a window around its position. Each curve is partitioned into equal-sized cells, a query probes the cells that
its window overlaps, and the candidates from all curves are merged by exact inner product.

The required window width depends on the data, so it is calibrated: exact neighbours are computed by brute force
for a sample of queries, and the narrowest window that meets the target recall is used. Structured data yields
narrow windows. For uniformly distributed vectors the windows cover a large fraction of the table, since no
ordering preserves their locality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse.llm import neighbours
from scanhouse.llm.arrays import as_matrix, matrix_column
from scanhouse.llm.hilbert import Curves
from scanhouse.llm.relational import with_cumulative_offset
from scanhouse.llm.tasks import map_partitions
from scanhouse.runtime import materialize
from scanhouse.sources.frames import create_empty_df

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_QUERY_BATCH_SIZE = 128
_VECTOR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SearchResult:
    """The result of :func:`search_curves`."""

    neighbours: DataFrame
    """``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (the double-precision inner product)."""
    window: int
    """The number of candidate vectors on each side of a query, per curve."""
    recall: float
    """The fraction of the calibration queries' true neighbours that fall within the window."""


def search_curves(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    curves: int = 8,
    axes: int = 8,
    target_recall: float = 0.97,
    sample_rows: int = 4096,
    calibration_queries: int = 256,
    cell_rows: int = 2048,
    seed: int = 0,
) -> SearchResult:
    """Find the approximate top ``k`` ``vectors`` by inner product for each of the ``queries``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. All valid vectors are indexed.
    Sampling is only used to scale the curves (``sample_rows``) and calibrate the window (``calibration_queries``).

    A query never matches its own id, and returns all candidates if there are fewer than ``k``. Ties are broken by
    smallest id. Rows with a null id are dropped, as are vectors that are null, zero, non-finite, contain a null
    or differ from the most common dimension. Repeated ids are deduplicated, keeping the smallest vector. Empty
    input yields an empty result.
    """
    vectors, queries = neighbours.filter_valid_vectors(
        vectors
    ), neighbours.filter_valid_vectors(queries)
    dimension = neighbours.most_common_length(vectors, F.size("embedding"))
    index_df, query_df = (
        materialize(
            neighbours.deduplicate_by_id(
                rows.filter(F.size("embedding") == dimension), "embedding"
            ),
            "vectors",
        )
        for rows in (vectors, queries)
    )
    if not len(calibration_sample := _sample(query_df, calibration_queries)):
        return SearchResult(
            create_empty_df(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA)),
            0,
            1.0,
        )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_norm = index_df.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    fitted_curves = Curves.fit(
        _embedding_matrix(_sample(index_df, sample_rows)), max_norm, curves, axes, seed
    )

    positions = _places(index_df, query_df, fitted_curves, count)
    required_widths = _required_window_widths(
        calibration_sample, index_df, positions, k
    )
    window = max(
        k + 1, int(np.quantile(required_widths, target_recall, method="higher"))
    )
    assign_index_cells = partial(
        _replicate_to_cells, reach_back=0, width=1, count=count, cell_rows=cell_rows
    )
    assign_probe_cells = partial(
        assign_index_cells, reach_back=window, width=2 * window
    )
    index_positions = positions.filter("is_stored")
    query_positions = positions.filter("NOT is_stored")
    tiler = neighbours.CellTiler(
        assign_index_cells(index_positions),
        assign_probe_cells(query_positions),
        cell_rows,
    )
    index = assign_index_cells(index_df.join(index_positions, "id"))
    probes = assign_probe_cells(query_df.join(query_positions, "id"))
    hits = tiler.search(index, probes, partial(_search_windows, k=k))
    ranked_hits = (
        neighbours.explode_ranked_hits(neighbours.merge_hits(hits, k))
        .withColumn("score", 0 - F.col("cost"))
        .drop("cost")
    )
    return SearchResult(ranked_hits, window, float(np.mean(required_widths <= window)))


def _sample(rows: DataFrame, size: int) -> pa.Table:
    return rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return as_matrix(rows["embedding"]).astype(np.float64)


def _places(
    index_df: DataFrame, query_df: DataFrame, curves: Curves, count: int
) -> DataFrame:
    """Compute ``places`` for each (``id``, ``is_stored``): the number of indexed vectors preceding it on each curve.

    A query sorts before indexed vectors with the same key, so those with the smallest ids are closest to it.
    """

    def with_curve_keys(rows: DataFrame, is_stored: bool) -> DataFrame:
        def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = curves.keys(_embedding_matrix(batch), as_queries=not is_stored)
                yield pa.record_batch({"id": batch["id"], "keys": matrix_column(keys)})

        keyed = map_partitions(rows, compute_keys, "id long, keys array<long>")
        return keyed.select(
            "id",
            F.lit(is_stored).alias("is_stored"),
            F.posexplode("keys").alias("curve", "key"),
        )

    entries = with_curve_keys(index_df, True).union(with_curve_keys(query_df, False))
    ordered = with_cumulative_offset(
        entries,
        ["curve", "key", "is_stored", "id"],
        F.col("is_stored").cast("long"),
        "before",
    )
    position = F.struct(
        "curve", (F.col("before") - F.col("curve").cast("long") * count).alias("place")
    )
    positions_by_id = ordered.groupBy("id", "is_stored").agg(
        F.array_sort(F.collect_list(position))["place"].alias("places")
    )
    return materialize(positions_by_id, "curve-places")


def _required_window_widths(
    queries: pa.Table, index_df: DataFrame, positions: DataFrame, k: int
) -> np.ndarray:
    """Return the minimum window that covers each true neighbour of the sampled queries on at least one curve."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
                yield _top_k_inner_products(
                    queries, batch[start : start + _VECTOR_BATCH_SIZE], True, k
                )

    # Small enough to broadcast: at most k rows per calibration query.
    ground_truth = neighbours.explode_ranked_hits(
        neighbours.merge_hits(
            map_partitions(index_df, search_brute_force, neighbours.HITS_SCHEMA), k
        )
    )
    query_positions = positions.filter("NOT is_stored").select(
        F.col("id").alias("query_id"), F.col("places").alias("origins")
    )
    true_neighbours = query_positions.join(
        F.broadcast(ground_truth), "query_id"
    ).select(F.col("vec_id").alias("id"), "origins")
    widths = F.zip_with(
        "places",
        "origins",
        lambda position, origin: F.greatest(position - origin + 1, origin - position),
    )
    min_widths = (
        positions.filter("is_stored")
        .join(F.broadcast(true_neighbours), "id")
        .select(F.array_min(widths))
        .collect()
    )
    return np.array([width for (width,) in min_widths] or [0])


def _replicate_to_cells(
    rows: DataFrame, reach_back: int, width: int, count: int, cell_rows: int
) -> DataFrame:
    """Replicate each row to every ``cell`` that its window ``[low, high)`` overlaps on each curve.

    A window that would extend past either end of the curve is shifted to stay in bounds.
    """
    low = F.greatest(
        F.least(F.col("place") - reach_back, F.lit(count - width)), F.lit(0)
    )
    return (
        rows.select("*", F.posexplode("places").alias("curve", "place"))
        .withColumns({"low": low, "high": F.least(low + width, F.lit(count))})
        .withColumn(
            "cell",
            F.explode(
                F.expr(f"sequence(low div {cell_rows}, (high - 1) div {cell_rows})")
            ),
        )
        .withColumn("cell", F.col("cell") * F.size("places") + F.col("curve"))
        .drop("is_stored", "places", "curve", "place")
    )


def _search_windows(
    index: pa.Table, probes: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Rank a cell's vectors within each query's window. Nearby queries are batched into one matrix multiplication."""
    index = index.sort_by("low")
    probes = probes.sort_by("low")
    positions = index["low"].to_numpy()
    for start in range(0, len(probes), _QUERY_BATCH_SIZE):
        queries = probes[start : start + _QUERY_BATCH_SIZE]
        low, high = (queries[bound].to_numpy()[:, None] for bound in ("low", "high"))
        span = slice(*np.searchsorted(positions, [low.min(), high.max()]))
        if span.start < span.stop:
            yield _top_k_inner_products(
                queries,
                index[span],
                (low <= positions[span]) & (positions[span] < high),
                k,
            )


def _top_k_inner_products(
    queries: pa.Table,
    vectors: pa.Table | pa.RecordBatch,
    candidate_mask: np.ndarray | bool,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` hits among the vectors selected by ``candidate_mask``.

    Floating-point rounding in a matrix product varies by position, so it is only used to shortlist candidates.
    Scores are then recomputed by summing in component order, so identical vectors always get identical scores.
    """
    query_matrix = _embedding_matrix(queries)
    vector_matrix = _embedding_matrix(vectors)
    query_ids = queries["id"].to_numpy()
    ids = vectors["id"].to_numpy()
    candidate_mask = candidate_mask & (query_ids[:, None] != ids)
    approx_scores = np.where(candidate_mask, query_matrix @ vector_matrix.T, -np.inf)
    kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
        :, -min(k, len(ids))
    ]
    tolerance = (
        1e-11
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(vector_matrix, axis=1).max()
    )
    rows, columns = np.nonzero(
        candidate_mask & (approx_scores >= (kth_scores - tolerance)[:, None])
    )
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _VECTOR_BATCH_SIZE):
        chunk = slice(start, start + _VECTOR_BATCH_SIZE)
        scores[chunk] = np.cumsum(
            query_matrix[rows[chunk]] * vector_matrix[columns[chunk]], axis=1
        )[:, -1]
    return neighbours.top_k_hits(query_ids[rows], ids[columns], -scores, k)
