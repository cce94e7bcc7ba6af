"""Hot key detection and skew-tolerant joins."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.runtime import eager_checkpoint, get_shuffle_partitions

MIN_SPLIT_ROWS_CONF_KEY = "spark.scanhouse.minPieceRows"
MAX_BROADCAST_ROWS_CONF_KEY = "spark.scanhouse.maxBroadcastRows"

_SPLITS_PER_TASK = 4
_MAX_SPLITS = 8192
_BUCKETS_PER_SPLIT = 16


@dataclass(frozen=True)
class HotKeys:
    """The hash buckets that exceed the target split size, and the number of splits each one needs.

    Classifying a key as hot only affects how work is partitioned. It never changes a result.
    """

    keys: tuple[str, ...]
    bucket_count: int
    pieces_by_bucket: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces_by_bucket)

    @property
    def total_pieces(self) -> int:
        return sum(self.pieces_by_bucket.values())

    def contains_row(self) -> Column:
        """Return whether the row's key hashes to a hot bucket."""
        return _hash_bucket(self.keys, self.bucket_count).isin(
            list(self.pieces_by_bucket)
        )

    def pieces_of_row(self) -> Column:
        """Return the number of splits for the row's key, or 1 if the key is not hot."""
        entries = ", ".join(
            f"{bucket}L, {num_splits}"
            for bucket, num_splits in self.pieces_by_bucket.items()
        )
        num_splits = F.expr(f"map({entries})")[
            _hash_bucket(self.keys, self.bucket_count)
        ]
        return F.when(self.contains_row(), num_splits).otherwise(1)


def _hash_bucket(keys: Sequence[str], bucket_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bucket_count))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> HotKeys:
    """Hash the keys into a fixed number of buckets, count the rows in each, and return the skewed buckets.

    Only the key columns are read. Regardless of table size, each task shuffles and the driver
    collects at most one count per bucket, for up to 131,072 buckets. If the input is already
    aggregated by key, ``weight_col`` names its row count column.
    """
    spark = df.sparkSession
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    num_splits = min(num_tasks * _SPLITS_PER_TASK, _MAX_SPLITS)
    bucket_count = num_splits * _BUCKETS_PER_SPLIT
    sizes = dict(
        df.groupBy(_hash_bucket(keys, bucket_count))
        .agg(F.sum(weight_col or F.lit(1)))
        .collect()
    )
    target_size = max(
        sum(sizes.values()) / num_splits,
        int(spark.conf.get(MIN_SPLIT_ROWS_CONF_KEY, "1000")),
    )
    splits_by_bucket = {
        bucket: math.ceil(size / target_size)
        for bucket, size in sizes.items()
        if size > target_size
    }
    return HotKeys(tuple(keys), bucket_count, splits_by_bucket)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys to spread them across tasks.

    ``spread_by`` names a column that varies within a key. The salt is a hash of that column rather
    than a random number, so it is deterministic across task retries. A right join emits an unmatched
    row for each of a hot key's salt values that has no rows in ``df``, so aggregate by key afterwards.
    Spark's skew join optimization does not apply when one side is an aggregate, as it usually is here.
    """
    if not hot_keys:
        return df.join(lookup, list(hot_keys.keys), how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), hot_keys.pieces_of_row())
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot_keys.pieces_of_row() - 1))
    )
    return salted_df.join(replicated_lookup, [*hot_keys.keys, "_salt"], how).drop(
        "_salt"
    )


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold in rows, for tables with a few fixed-width columns."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_CONF_KEY, "1000000"))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Inner-join ``df`` to a derived lookup table of fixed-width columns that is usually, but not always, small.

    The lookup is checkpointed and counted first. If it is within the broadcast threshold, it is
    broadcast to avoid shuffling ``df``; otherwise the join falls back to :func:`salted_join`.
    """
    lookup = eager_checkpoint(lookup)
    if lookup.count() <= get_max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys))
    return salted_join(df, lookup, find_hot_keys(df, keys), spread_by)
