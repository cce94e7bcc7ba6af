"""Shared vector search utilities: vector validation, bounded-size tiling and merging of partial top-k results."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from scanhouse.llm.arrays import list_column, ranges
from scanhouse.llm.relational import LookupTable
from scanhouse.llm.tasks import map_partitions, ship_library

# A query's best candidates so far, sorted by ascending cost.
HITS_SCHEMA = "query_id long, ids array<long>, costs array<double>"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite, nonzero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def most_common_length(df: DataFrame, length: Column) -> int | None:
    """Return the most frequent positive ``length`` (the largest on ties), or ``None`` if there is none."""
    counts = df.groupBy(length.alias("length")).count().filter("length > 0")
    return counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0]


def deduplicate_by_id(df: DataFrame, value_column: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, aliased to ``id``, with the minimum of ``value_column``."""
    by_id = df.filter(F.isnotnull("vec_id")).groupBy(
        F.col("vec_id").cast("long").alias("id")
    )
    return by_id.agg(F.min(value_column).alias(value_column))


class CellTiler:
    """Cogroups index rows and probes by ``cell``, in tiles of at most roughly ``tile_rows`` rows per side.

    Both sides are counted first. A cell that exceeds the limit on either side is hash-partitioned into tiles by ``id``.
    """

    def __init__(self, index: DataFrame, probes: DataFrame, tile_rows: int):
        tagged_rows = index.select("cell", F.lit(True).alias("indexed")).union(
            probes.select("cell", F.lit(False))
        )
        tile_counts = tagged_rows.groupBy("cell").agg(
            F.ceil(F.count_if("indexed") / tile_rows).cast("int").alias("index_tiles"),
            F.ceil(F.count_if(~F.col("indexed")) / tile_rows)
            .cast("int")
            .alias("probe_tiles"),
        )
        self._cells = LookupTable(
            tile_counts.filter("index_tiles > 0 AND probe_tiles > 0"), "cell"
        )

    def search(
        self,
        index: DataFrame,
        probes: DataFrame,
        match_fn: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
    ) -> DataFrame:
        """Apply ``match_fn`` to each tile's index rows and probes, and return the hits."""

        def search_tile(index_rows: pa.Table, probe_rows: pa.Table) -> pa.Table:
            hit_batches = (
                match_fn(index_rows, probe_rows)
                if len(index_rows) and len(probe_rows)
                else ()
            )
            return pa.Table.from_batches(
                [top_k_hits(*np.empty((3, 0), np.int64), 1), *hit_batches]
            )

        ship_library(index.sparkSession)
        tiles = self._dealt(index, "index", "probe").cogroup(
            self._dealt(probes, "probe", "index")
        )
        return tiles.applyInArrow(search_tile, HITS_SCHEMA)

    def _dealt(self, df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            self._cells.join(df, "id")
            .withColumn(f"{side}_tile", F.pmod(F.hash("id"), F.col(f"{side}_tiles")))
            .withColumn(
                f"{other_side}_tile",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
            )
            .drop("index_tiles", "probe_tiles")
            .groupBy("cell", "index_tile", "probe_tile")
        )


def top_k_hits(
    query_ids: np.ndarray, ids: np.ndarray, costs: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the ``k`` lowest-cost distinct candidates per query, sorted by query id. Ties go to the smaller id."""
    order = np.lexsort((ids, costs, query_ids))
    query_ids = query_ids[order]
    ids = ids[order]
    costs = costs[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (ids[1:] != ids[:-1]) | (query_ids[1:] != query_ids[:-1])
    unique_query_ids, starts, counts = np.unique(
        query_ids[is_first], return_index=True, return_counts=True
    )
    counts = np.minimum(counts, k)
    top_indices = np.flatnonzero(is_first)[ranges(starts, counts)]
    hits = {
        "ids": list_column(ids[top_indices], counts),
        "costs": list_column(costs[top_indices].astype(np.float64), counts),
    }
    return pa.record_batch({"query_id": unique_query_ids} | hits)


def merge_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge partial top-k lists into one row per query. The lists are streamed, so there can be any number of them."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            parts = [*pending, batch]
            query_ids = [
                np.repeat(part["query_id"], pc.list_value_length(part["ids"]))
                for part in parts
            ]
            ids, costs = (
                [part[name].flatten().to_numpy() for part in parts]
                for name in ("ids", "costs")
            )
            merged = top_k_hits(*map(np.concatenate, (query_ids, ids, costs)), k)
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    return map_partitions(
        hits.repartition("query_id").sortWithinPartitions("query_id"),
        merge_partition,
        HITS_SCHEMA,
    )


def explode_ranked_hits(hits: DataFrame) -> DataFrame:
    """Explode merged hits into one row per hit: ``query_id``, 1-based ``rank``, ``vec_id`` and ``cost``."""
    exploded = hits.select("query_id", F.posexplode(F.arrays_zip("ids", "costs")))
    return exploded.select(
        "query_id",
        (exploded.pos + 1).alias("rank"),
        exploded.col.ids.alias("vec_id"),
        exploded.col.costs.alias("cost"),
    )
