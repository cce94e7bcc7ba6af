"""Standard volume, delay and weight reports.

Facts are pre-aggregated by id before dimension joins and window functions, so later steps process
one row per hub and day regardless of data skew.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scanhouse.functions.values import has_status, percent
from scanhouse.operators.skew import lookup_join
from scanhouse.schemas import DELIVERED, EVENT_KEY, PERCENT


def daily_city_volume(facts: DataFrame, hubs: DataFrame, dates: DataFrame) -> DataFrame:
    """Count events per city and day across the city's hubs, excluding facts with an unknown hub or date."""
    per_hub = facts.groupBy("hub_id", "date_key").count()
    return (
        per_hub.join(hubs, "hub_id")
        .join(dates, "date_key", "left_semi")
        .groupBy("hub_city", "date_key")
        .agg(F.sum("count").alias("event_count"))
        .orderBy("date_key", "hub_city")
    )


def top_delay_cities(facts: DataFrame, hubs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` cities by rounded delay rate, breaking ties by city name in ascending order."""
    per_hub = facts.groupBy("hub_id").agg(
        F.count_if("is_delayed").alias("delays"), F.count("*").alias("events")
    )
    return (
        per_hub.join(hubs, "hub_id")
        .groupBy("hub_city")
        .agg(
            F.sum("delays").alias("delayed_count"),
            F.sum("events").alias("total_events"),
        )
        .withColumn("delay_pct", percent(F.col("delayed_count"), F.col("total_events")))
        .orderBy(F.desc("delay_pct"), "hub_city")
        .limit(top_n)
    )


def hub_weight_rank(facts: DataFrame) -> DataFrame:
    """Rank events within each hub by descending weight, nulls first. Ties share a rank.

    Only a hub's distinct weights are sorted, and decimal(6,2) has fewer than two million values.
    The ranks are then joined back to the events, so a hot hub is never sorted in a single task.
    """
    # A struct key makes the join null-safe on both hub and weight.
    join_key = F.struct("hub_id", "weight_kg").alias("slot")
    weight_window = Window.partitionBy("hub_id").orderBy(
        F.desc_nulls_first("weight_kg")
    )
    preceding_count = F.sum("count").over(weight_window) - F.col("count")
    ranks = (
        facts.groupBy("hub_id", "weight_kg")
        .count()
        .select(join_key, (preceding_count + 1).alias("weight_rank"))
    )
    ranked = lookup_join(
        facts.select("*", join_key), ranks, ["slot"], spread_by="event_id"
    )
    return ranked.select("shipment_id", "hub_id", "weight_kg", "weight_rank")


def running_delivered(facts: DataFrame) -> DataFrame:
    """Count deliveries per hub and active day, with a running total."""
    daily = facts.groupBy("hub_id", "date_key").agg(
        F.count_if(has_status(DELIVERED)).alias("delivered_today")
    )
    return _sort_by_hub_and_day(
        daily.withColumn(
            "running_delivered", F.sum("delivered_today").over(_hub_daily_window())
        )
    )


def delay_rate_change(facts: DataFrame) -> DataFrame:
    """Compute each hub's rounded daily delay rate and its change since the hub's previous active day."""
    rate = percent(F.count_if("is_delayed"), F.count("*"))
    change = F.col("delay_pct") - F.lag("delay_pct").over(_hub_daily_window())
    daily = facts.groupBy("hub_id", "date_key").agg(rate.alias("delay_pct"))
    return _sort_by_hub_and_day(
        daily.withColumn("delay_pct_change", change.cast(PERCENT))
    )


def _hub_daily_window() -> WindowSpec:
    return Window.partitionBy("hub_id").orderBy(F.asc_nulls_last("date_key"))


def _sort_by_hub_and_day(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("hub_id"), F.asc_nulls_last("date_key"))


def partner_heaviest(
    facts: DataFrame, partners: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each partner's ``top_n`` heaviest events, with null weights first and ties broken by event key.

    Spark pushes the row number filter down as a limit that each task applies before the shuffle
    (for ``top_n`` up to 1,000), so the window processes only a few rows per task and partner.
    """
    weight_window = Window.partitionBy("partner_id").orderBy(
        F.desc_nulls_first("weight_kg"), *EVENT_KEY
    )
    return (
        facts.withColumn("place", F.row_number().over(weight_window))
        .filter(F.col("place") <= top_n)
        .join(partners, "partner_id")
        .orderBy("partner_name", "place")
        .select("partner_name", "shipment_id", "weight_kg")
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicate event keys, with their row count in ``copies``."""
    return (
        events.groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def hourly_volume(facts: DataFrame) -> DataFrame:
    """Count events by hour of day (UTC) across all dates."""
    by_hour = facts.groupBy(F.hour("event_time").alias("hour_of_day"))
    return by_hour.agg(F.count("*").alias("event_count")).orderBy("hour_of_day")


def star_wide_events(
    facts: DataFrame, hubs: DataFrame, partners: DataFrame, dates: DataFrame
) -> DataFrame:
    """Denormalize facts by inner joining all three dimensions.

    No broadcast hint is used: Spark decides whether to broadcast each dimension from its file size.
    """
    joined = (
        facts.join(hubs, "hub_id").join(partners, "partner_id").join(dates, "date_key")
    )
    fact_cols = [
        "event_id",
        *EVENT_KEY,
        "weight_kg",
        "destination_pincode",
        "is_delayed",
        "date_key",
    ]
    date_cols = ["week_of_year", "month", "year", "is_weekend"]
    return joined.select(
        *fact_cols, "hub_code", "hub_city", "region", "partner_name", *date_cols
    )
