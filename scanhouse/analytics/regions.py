"""Hub region history and regional volume reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.operators.dedupe import last_per_key


def region_assignments(hubs: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest recorded change per known hub and ``effective_date``, breaking ties by greatest region."""
    hub_changes = changes.dropna(subset="effective_date").join(
        hubs.select("hub_id", "hub_code"), "hub_code"
    )
    latest_changes = last_per_key(
        hub_changes, ["hub_id", "effective_date"], ["recorded_at", "region"]
    )
    return latest_changes.select("hub_id", "effective_date", "region")


def hub_region_history(hubs: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of hub regions, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    A change that repeats the previous region does not create a version. A hub with no changes has a
    single version, taken from the hub dimension.
    """
    window = Window.partitionBy("hub_id").orderBy("effective_date")
    is_new_version = (F.row_number().over(window) == 1) | ~F.lag("region").over(
        window
    ).eqNullSafe(F.col("region"))
    versions = (
        region_assignments(hubs, changes)
        .withColumn("is_news", is_new_version)
        .filter("is_news")
        .select(
            "hub_id",
            "effective_date",
            F.col("region").alias("assigned_region"),
            F.lead("effective_date").over(window).alias("next_date"),
        )
    )
    has_assignment = F.col("effective_date").isNotNull()
    return hubs.join(versions, "hub_id", "left").select(
        "hub_id",
        "hub_code",
        F.when(has_assignment, F.col("assigned_region"))
        .otherwise(F.col("region"))
        .alias("region"),
        F.coalesce("effective_date", "valid_from").alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        F.col("next_date").isNull().alias("is_current"),
    )


def region_volume_as_of(
    facts: DataFrame, hubs: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count events and delays per day and region, using each hub's region as of that day.

    The as-of join unions daily counts with region changes and forward-fills the latest change per
    hub. Days before a hub's first change use the region from the hub dimension.
    """
    daily_counts = (
        facts.dropna(subset="date_key")
        .groupBy("hub_id", "date_key")
        .agg(F.count("*").alias("events"), F.count_if("is_delayed").alias("delays"))
    )
    # The struct distinguishes a change to a null region from no change at all.
    assignments = region_assignments(hubs, changes).select(
        "hub_id",
        F.col("effective_date").alias("date_key"),
        F.struct("region").alias("change"),
    )
    as_of_window = Window.partitionBy("hub_id").orderBy("date_key")
    region = F.when(F.col("change").isNotNull(), F.col("change.region")).otherwise(
        F.col("region")
    )
    return (
        daily_counts.unionByName(assignments, allowMissingColumns=True)
        .withColumn("change", F.last("change", ignorenulls=True).over(as_of_window))
        .dropna(subset="events")
        .join(hubs, "hub_id")
        .groupBy(region.alias("region"), "date_key")
        .agg(
            F.sum("events").alias("event_count"), F.sum("delays").alias("delayed_count")
        )
    )


def region_month_subtotals(
    facts: DataFrame, hubs: DataFrame, dates: DataFrame
) -> DataFrame:
    """Roll up events, delays and exact distinct shipments by city, region and overall, both monthly and all-time."""
    geo_cols = ["region", "hub_city"]
    time_cols = ["year", "month"]
    grouping_sets = [
        geo_cols[:depth] + period for depth in (2, 1, 0) for period in (time_cols, [])
    ]
    place_level = (
        F.when(F.grouping("hub_city") == 0, "city")
        .when(F.grouping("region") == 0, "region")
        .otherwise("all")
    )
    time_level = F.when(F.grouping("month") == 0, "month").otherwise("all")
    return (
        facts.join(hubs, "hub_id")
        .join(dates, "date_key")
        .groupBy("shipment_id", *geo_cols, *time_cols)
        .agg(F.count("*").alias("events"), F.count_if("is_delayed").alias("delays"))
        .groupingSets(grouping_sets, *geo_cols, *time_cols)
        .agg(
            place_level.alias("place_level"),
            time_level.alias("time_level"),
            F.sum("events").alias("event_count"),
            F.sum("delays").alias("delayed_count"),
            F.count_distinct("shipment_id").alias("shipment_count"),
        )
        .select(
            "place_level",
            "time_level",
            *geo_cols,
            *time_cols,
            "event_count",
            "delayed_count",
            "shipment_count"
        )
    )
