"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.schemas import ARRIVAL_ORDER


def arrival_order(events: DataFrame) -> list[str]:
    """Return the columns of ``events`` that define arrival order."""
    return [name for name in ARRIVAL_ORDER if name in events.columns]


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the first row per key, sorted by ``order``, plus any ``totals`` aggregated over the key's rows.

    Null keys compare equal and nulls sort first. This uses an aggregate instead of a window, so each task
    partially aggregates its duplicates before the shuffle and hot keys do not cause skew.
    """
    return _deduplicate_by_key(F.min, rows, keys, order, totals)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key."""
    return _deduplicate_by_key(F.max, rows, keys, order, totals)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in dict.fromkeys([*order, *rows.columns]) if name not in keys
    ]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols)).alias("_chosen"),
        *(total.alias(name) for name, total in totals.items()),
    )
    return deduplicated.select(
        *(name if name in keys else f"_chosen.{name}" for name in rows.columns), *totals
    )
