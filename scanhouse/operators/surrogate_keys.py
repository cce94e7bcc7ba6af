"""Surrogate key generation for new warehouse rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_surrogate_keys(
    df: DataFrame, id_col: str, max_id: Column | int, sort_cols: Sequence[str]
) -> DataFrame:
    """Add ``id_col`` with unique IDs greater than ``max_id``. Write the result without another shuffle.

    IDs are generated per partition, so no single task processes all rows. IDs have gaps between
    partitions, and the bigint range covers about a billion partitions in total. Sorting by
    ``sort_cols``, which must uniquely identify a row, keeps the IDs deterministic across task retries.
    """
    return df.sortWithinPartitions(*sort_cols).withColumn(
        id_col, F.monotonically_increasing_id() + max_id + 1
    )


def max_id_subquery(df: DataFrame, id_col: str, lower_bound: int = 0) -> Column:
    """Return a scalar subquery for the maximum ID in ``df``, or ``lower_bound`` if no ID exceeds it."""
    return df.agg(F.greatest(F.max(id_col), F.lit(lower_bound))).scalar()
