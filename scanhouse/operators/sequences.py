"""Skew-aware window operations over each key's ordered rows.

A window partitioned by key puts all of a key's rows in one task. To avoid that, hot keys are range
partitioned into *slices* of roughly equal size, the window runs within each slice, and the results
are merged across slice boundaries. Without hot keys, only a regular window is used.

``order`` always names two non-null bigint columns: a position, such as a timestamp, and a
tie-breaker that is unique within the key.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scanhouse.operators.skew import HotKeys, find_hot_keys

Order = tuple[str, str]


def with_adjacent_values(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column
) -> DataFrame:
    """Add ``previous`` and ``following``: the key's nearest non-null ``value`` before and after each row."""
    hot_keys = find_hot_keys(df, keys)
    values_df = df.withColumn("_value", value)
    if not hot_keys:
        return values_df.select(
            *df.columns, *_neighbours(Window.partitionBy(*keys).orderBy(*order))
        )

    sliced_df = _with_range_slices(values_df, hot_keys, order)
    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    boundaries_df = (
        sliced_df.filter(hot_keys.contains_row())
        .groupBy(*keys, "_slice")
        .agg(
            F.min_by("_value", sort_key).alias("_head"),
            F.max_by("_value", sort_key).alias("_tail"),
        )
    )
    adjacent_df = boundaries_df.select(
        *keys,
        "_slice",
        *_neighbours(Window.partitionBy(*keys).orderBy("_slice"), "_tail", "_head"),
    )
    # A sentinel row at each end of a slice holds the nearest non-null value from the slices on that side.
    sentinels_df = adjacent_df.select(
        *keys,
        "_slice",
        F.expr("stack(2, -1, previous, 1, following) AS (_side, _value)"),
    )
    padded_df = sliced_df.withColumn("_side", F.lit(0)).unionByName(
        sentinels_df, allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_side", *order)
    return (
        padded_df.select(*df.columns, "_side", *_neighbours(slice_window))
        .filter("_side = 0")
        .drop("_side")
    )


def _neighbours(
    window: WindowSpec, lag_col: str = "_value", lead_col: str = "_value"
) -> list[Column]:
    return [
        F.expr(f"lag({lag_col}) IGNORE NULLS").over(window).alias("previous"),
        F.expr(f"lead({lead_col}) IGNORE NULLS").over(window).alias("following"),
    ]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    same: Sequence[str] = (),
    max_gap: int | None = None,
) -> DataFrame:
    """Return one row per run: a key's consecutive rows that match on ``same`` and are at most ``max_gap`` apart.

    Each output row contains the keys, the ``same`` columns, the run's first and last positions
    (``run_start`` and ``run_end``), and its row count (``run_rows``).
    """
    position = F.col(order[0])
    spans = df.withColumns(
        {"run_start": position, "run_end": position, "run_rows": F.lit(1)}
    )
    join_spans = partial(_merge_spans, same=same, max_gap=max_gap)
    run_columns = [*keys, *same, "run_start", "run_end", "run_rows"]

    hot_keys = find_hot_keys(df, keys)
    runs_df = join_spans(
        spans.filter(~hot_keys.contains_row()) if hot_keys else spans, keys, order
    ).select(*run_columns)
    if not hot_keys:
        return runs_df

    slice_runs_df = join_spans(
        _with_range_slices(spans.filter(hot_keys.contains_row()), hot_keys, order),
        [*keys, "_slice"],
        order,
    )
    # Only a slice's first and last runs can cross a boundary, so only those go into the key's shared partition.
    is_first = F.col("_place") == 0
    regrouped_df = slice_runs_df.withColumn(
        "_inside", F.when(~is_first & ~F.col("_is_last"), F.col("_slice"))
    )
    hot_runs_df = join_spans(
        regrouped_df, [*keys, "_inside"], ["_slice", "_place"], may_join=is_first
    )
    return runs_df.unionByName(hot_runs_df.select(*run_columns))


def _merge_spans(
    spans: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    same: Sequence[str],
    max_gap: int | None,
    may_join: Column | bool = True,
) -> DataFrame:
    """Merge each group's consecutive spans into runs, adding a row offset (``_place``) and an ``_is_last`` flag.

    The window propagates each run's start to its last span, so no ``groupBy`` is needed.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_end = F.lag("run_end").over(window)
    continues_run = previous_end.isNotNull() & may_join
    for col_name in same:
        continues_run &= F.lag(col_name).over(window).eqNullSafe(F.col(col_name))
    if max_gap is not None:
        continues_run &= F.col("run_start") - previous_end <= max_gap

    def value_at_run_start(monotonic_col: str) -> Column:
        return F.max(F.when(~F.col("_joins"), F.col(monotonic_col))).over(
            running_window
        )

    flagged_df = spans.withColumns(
        {
            "_joins": continues_run,
            "_rows_before": F.sum("run_rows").over(running_window) - F.col("run_rows"),
        }
    )
    cumulative_df = flagged_df.select(
        *groups,
        *same,
        value_at_run_start("run_start").alias("run_start"),
        "run_end",
        (
            F.col("_rows_before")
            + F.col("run_rows")
            - value_at_run_start("_rows_before")
        ).alias("run_rows"),
        value_at_run_start("_rows_before").alias("_place"),
        F.lead("_joins").over(window).alias("_goes_on"),
    )
    return cumulative_df.filter(~F.col("_goes_on").eqNullSafe(True)).withColumn(
        "_is_last", F.col("_goes_on").isNull()
    )


def _with_range_slices(df: DataFrame, hot_keys: HotKeys, order: Order) -> DataFrame:
    """Add ``_slice``, which is non-decreasing in ``order`` within a hot key and null for other keys.

    Slice boundaries are quantiles of the hot-key rows' positions. A very frequent position is
    certain to be a boundary, so rows on a boundary are split further by the tie-breaker.
    """
    position, tie_breaker = order
    num_slices = hot_keys.total_pieces
    fractions = F.expr(
        f"array({', '.join(f'{i / num_slices!r}D' for i in range(1, num_slices))})"
    )
    quantiles = (
        F.percentile_approx(col_name, fractions, 4 * num_slices) for col_name in order
    )
    position_bounds, tie_breaker_bounds = (
        df.filter(hot_keys.contains_row()).agg(*quantiles).first()
    )

    position_bucket = _bisect_left(position_bounds, F.col(position))
    is_on_boundary = F.get(_bigint_array(position_bounds), position_bucket) == F.col(
        position
    )
    tie_breaker_bucket = F.when(
        is_on_boundary, _bisect_left(tie_breaker_bounds, F.col(tie_breaker))
    ).otherwise(-1)
    slice_id = F.struct(
        position_bucket.alias("between"), tie_breaker_bucket.alias("part")
    )
    return df.withColumn("_slice", F.when(hot_keys.contains_row(), slice_id))


def _bisect_left(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` that are less than ``value``, using binary search."""
    sorted_array = _bigint_array(sorted_values)
    strides = F.lit(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))]
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _bigint_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
