"""DataFrame helpers that tolerate heavy skew (one key holding a third of all rows). None runs Python on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.operators.skew import find_hot_keys, get_max_broadcast_rows, salted_join
from scanhouse.runtime import eager_checkpoint, materialize
from scanhouse.sources.files import staged

_BROADCAST_BYTES_PER_ROW = 32


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(*content_cols: str) -> Column:
    """Build a composite key of ``doc_id`` and a content hash, to distinguish documents with duplicate or null IDs."""
    content_hash = F.xxhash64(*content_cols, *(F.isnull(name) for name in content_cols))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def with_cumulative_offset(
    df: DataFrame, order_by: Sequence[Column | str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight`` over rows sorted by ``order_by``.

    Rows are range-partitioned and summed within each partition, so only partition totals are combined globally.
    Ties keep their input order and may span partitions. Range boundaries come from sampling, so the
    partitioning is materialized before it is used downstream.
    """
    row_id_col, part_col, base_col = (
        unique_column_name(df, name) for name in ("_tie", "_part", "_base")
    )
    with staged(
        df.withColumn(row_id_col, F.monotonically_increasing_id()), "unsorted"
    ) as indexed_df:
        partitioned_df = materialize(
            indexed_df.repartitionByRange(*order_by, row_id_col).withColumn(
                part_col, F.spark_partition_id()
            ),
            "ranges",
        )
    totals_df = partitioned_df.groupBy(part_col).agg(F.sum(weight).alias(base_col))
    offsets_df = totals_df.withColumn(
        base_col, F.sum(base_col).over(Window.orderBy(part_col)) - F.col(base_col)
    )
    window = (
        Window.partitionBy(part_col)
        .orderBy(*order_by, row_id_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Safe to broadcast: there is only one base offset per shuffle partition.
    return (
        partitioned_df.join(F.broadcast(offsets_df), part_col)
        .withColumn(output_col, F.col(base_col) + F.sum(weight).over(window) - weight)
        .drop(row_id_col, part_col, base_col)
    )


class LookupTable:
    """A checkpointed table with one or a few rows per join key, for joining to large tables.

    It is broadcast if its estimated size is small enough. Otherwise both sides are shuffled, with hot keys salted.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = list(keys)
        self.rows = eager_checkpoint(df)
        self.count, size_bytes = self.rows.agg(
            F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()
        self.is_small = (size_bytes or 0) <= get_max_broadcast_rows(
            df.sparkSession
        ) * _BROADCAST_BYTES_PER_ROW

    def join(
        self, df: DataFrame, salt_by: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to the table. If keys can repeat in ``df``, ``salt_by`` names a column that varies within a key."""
        if self.is_small or salt_by is None:
            return df.join(
                F.broadcast(self.rows) if self.is_small else self.rows, self.keys, how
            )
        return salted_join(df, self.rows, find_hot_keys(df, self.keys), salt_by, how)


def to_keyed_rows(documents: DataFrame, key: Column) -> DataFrame:
    """Wrap each document as ``key`` and a ``row`` struct, so its columns cannot collide with temporary columns."""
    return documents.select(key.alias("key"), F.struct("*").alias("row"))


def anti_join_by_key(
    documents: DataFrame, key: Column, excluded_df: DataFrame
) -> DataFrame:
    """Return the documents whose key is not in the ``key`` column of ``excluded_df``, preserving all columns."""
    lookup = LookupTable(excluded_df.select("key").distinct(), "key")
    return lookup.join(to_keyed_rows(documents, key), "key", "left_anti").select(
        "row.*"
    )
