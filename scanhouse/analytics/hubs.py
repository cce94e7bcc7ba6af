"""Hub volume and reliability reports.

All windows run over data pre-aggregated by hub and day, hour or minute, so their size depends on
the time range rather than the number of events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.functions.times import (
    HOUR,
    MINUTE,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    week_start,
)
from scanhouse.functions.values import floor_to, has_status
from scanhouse.operators.skew import lookup_join
from scanhouse.schemas import STATUSES


def hub_daily_average(facts: DataFrame, hubs: DataFrame) -> DataFrame:
    """Compute total events, active days, and average and peak events per active day for all hubs, even idle ones."""
    daily_counts = facts.dropna(subset="date_key").groupBy("hub_id", "date_key").count()
    totals = daily_counts.groupBy("hub_id").agg(
        F.sum("count").alias("event_count"),
        F.count("*").alias("active_days"),
        F.avg("count").alias("avg_events_per_day"),
        F.max("count").alias("peak_day_events"),
    )
    return (
        hubs.select("hub_id", "hub_code", "hub_city")
        .join(totals, "hub_id", "left")
        .fillna(0, ["event_count", "active_days", "peak_day_events"])
        .drop("hub_id")
    )


def weekly_hub_growth(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute each hub's weekly volume (Monday to Sunday) and its growth over the previous calendar week."""
    daily_counts = (
        facts.dropna(subset="hub_id")
        .groupBy("hub_id", "date_key")
        .count()
        .join(dates, "date_key")
    )
    weekly_counts = daily_counts.groupBy(
        "hub_id", week_start(F.col("date_key")).alias("week_start")
    ).agg(
        F.sum("count").alias("event_count"),
        F.sum(F.when(F.col("is_weekend"), F.col("count")).otherwise(0)).alias(
            "weekend_count"
        ),
    )
    prev_week = (
        Window.partitionBy("hub_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    with_prev = weekly_counts.withColumn(
        "previous_count", F.coalesce(F.sum("event_count").over(prev_week), F.lit(0))
    )
    return with_prev.withColumn(
        "growth",
        F.try_divide(F.col("event_count") - F.col("previous_count"), "previous_count"),
    )


def hub_status_mix(facts: DataFrame) -> DataFrame:
    """Pivot each hub's event counts into one column per known status, plus ``other`` for unrecognized values."""
    status_counts = (
        F.count_if(has_status(status)).alias(status.lower()) for status in STATUSES
    )
    return facts.groupBy("hub_id").agg(
        *status_counts, F.count_if(~F.col("status").isin(*STATUSES)).alias("other")
    )


def delay_spike_days(
    facts: DataFrame, baseline_days: int = 28, min_z_score: float = 3.0
) -> DataFrame:
    """Detect daily delay spikes by z-score against the hub's rate over the prior ``baseline_days`` calendar days."""
    daily_counts = (
        facts.dropna(subset=["hub_id", "date_key"])
        .groupBy("hub_id", "date_key")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_delayed").alias("delayed_count"),
        )
    )
    baseline_window = (
        Window.partitionBy("hub_id")
        .orderBy(F.unix_date("date_key"))
        .rangeBetween(-baseline_days, -1)
    )
    # Cast to double because the product of three counts overflows a bigint for a large hub.
    baselines = daily_counts.withColumns(
        {
            "past_events": F.sum("event_count").over(baseline_window).cast("double"),
            "past_delays": F.sum("delayed_count").over(baseline_window).cast("double"),
        }
    )
    events = F.col("event_count")
    delays = F.col("delayed_count")
    past_events = F.col("past_events")
    past_delays = F.col("past_delays")
    excess = delays * past_events - events * past_delays
    z_score = F.try_divide(
        excess, F.sqrt(events * past_delays * (past_events - past_delays))
    )
    scored = baselines.withColumns(
        {"baseline_rate": past_delays / past_events, "z_score": z_score}
    )
    return scored.filter(F.col("z_score") >= min_z_score).drop(
        "past_events", "past_delays"
    )


def hub_peak_load(facts: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Find each hub's busiest ``window_minutes`` window that starts at one of its events. Ties go to the earliest.

    Per-minute counts give lower and upper bounds on each window's load, which prunes nearly all start
    times. Individual events are examined only in the first and last minute of the remaining candidates.
    """
    window_micros = window_minutes * MINUTE
    scans = facts.dropna(subset="hub_id").select(
        "event_id", "hub_id", epoch_micros(F.col("event_time")).alias("at")
    )
    scans = scans.withColumn("minute", floor_to(F.col("at"), MINUTE))

    hub_window = Window.partitionBy("hub_id")

    def cumulative_count(offset: int) -> Column:
        """Count scans up to ``offset``. Running totals take one pass; Spark recomputes sliding frames per row."""
        return F.sum("count").over(
            hub_window.orderBy("minute").rangeBetween(Window.unboundedPreceding, offset)
        )

    preceding_count = cumulative_count(0) - F.col("count")
    bounds = (
        scans.groupBy("hub_id", "minute")
        .count()
        .withColumn(
            "aligned_load", cumulative_count(window_micros - MINUTE) - preceding_count
        )
        .withColumn("greatest_load", cumulative_count(window_micros) - preceding_count)
        .withColumn("load_to_beat", F.max("aligned_load").over(hub_window))
    )
    # As the window start slides through a minute, that minute's events exit and those one window length later enter.
    boundary_minutes = bounds.filter("greatest_load >= load_to_beat").select(
        "hub_id",
        F.col("minute").alias("start_minute"),
        "aligned_load",
        F.expr(
            f"stack(2, minute, -1, minute + {window_micros}, 1) AS (minute, change)"
        ),
    )
    deltas = (
        lookup_join(scans, boundary_minutes, ["hub_id", "minute"], spread_by="event_id")
        .groupBy(
            "hub_id",
            "start_minute",
            "aligned_load",
            (F.col("at") - F.col("minute")).alias("slide"),
        )
        .agg(F.sum("change").alias("change"), (F.min("change") < 0).alias("is_start"))
    )
    offset_window = Window.partitionBy("hub_id", "start_minute").orderBy("slide")
    load = F.col("aligned_load") + F.sum("change").over(offset_window) - F.col("change")
    candidates = deltas.withColumns(
        {"load": load, "start": F.col("start_minute") + F.col("slide")}
    ).filter("is_start")
    return candidates.groupBy("hub_id").agg(
        from_epoch_micros(F.min_by("start", F.struct(-F.col("load"), "start"))).alias(
            "peak_start"
        ),
        F.max("load").alias("peak_events"),
    )


def hub_silent_gaps(facts: DataFrame, hours: int = 12) -> DataFrame:
    """Find gaps longer than ``hours`` (a whole number) between a hub's consecutive scans.

    Such a gap cannot fit within one clock hour, so only the first and last scan of each hour are needed.
    """
    if hours < 1:
        raise ValueError("a gap must be at least one hour long")
    hourly_bounds = (
        facts.dropna(subset="hub_id")
        .groupBy("hub_id", F.col("event_time").cast("date"), F.hour("event_time"))
        .agg(
            F.min("event_time").alias("first_scan"),
            F.max("event_time").alias("last_scan"),
        )
    )
    previous_scan = F.lag("last_scan").over(
        Window.partitionBy("hub_id").orderBy("first_scan")
    )
    gaps = hourly_bounds.select(
        "hub_id", previous_scan.alias("gap_start"), F.col("first_scan").alias("gap_end")
    )
    gap_micros = micros_between(F.col("gap_start"), F.col("gap_end"))
    return gaps.filter(gap_micros > hours * HOUR).withColumn(
        "gap_hours", gap_micros / HOUR
    )
