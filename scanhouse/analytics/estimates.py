"""Approximate aggregations that trade a small, documented error for fixed memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.schemas import DELIVERED

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations out.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_distinct_shipments(facts: DataFrame) -> DataFrame:
    """Estimate distinct shipments per hub for each day and its trailing window of seven calendar days.

    Builds one HyperLogLog sketch per hub and day and unions them for the weekly count, so shipment ids
    are never shuffled.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("shipment_id"), _HLL_PRECISION)
    daily_sketches = (
        facts.dropna(subset=["hub_id", "date_key"])
        .groupBy("hub_id", "date_key")
        .agg(F.count("*").alias("event_count"), sketch.alias("seen"))
    )
    week_window = (
        Window.partitionBy("hub_id")
        .orderBy(F.unix_date("date_key"))
        .rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "hub_id",
        "date_key",
        "event_count",
        F.hll_sketch_estimate("seen").alias("day_shipments"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(week_window)).alias(
            "week_shipments"
        ),
    )


def approx_weight_quantiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate event weight percentiles per hub, with a rank error of at most 0.1%."""
    fractions = [percentile / 100 for percentile in percentiles]
    hub_stats = (
        facts.dropna(subset="weight_kg")
        .groupBy("hub_id")
        .agg(
            F.count("*").alias("weight_count"),
            F.percentile_approx("weight_kg", fractions, _QUANTILE_ACCURACY).alias(
                "weights"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "weights")).alias(
        "percentile", "weight_kg"
    )
    return hub_stats.select("*", quantiles).select(
        "hub_id", "percentile", "weight_count", "weight_kg"
    )


def frequent_destinations(
    facts: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the pincodes that receive at least ``1 / support_denominator`` of all deliveries.

    The counts are currently exact: pincode cardinality is low enough that partial aggregation in each
    task is cheaper than a frequent-items sketch, which a single task would have to merge.
    """
    deliveries = facts.filter(
        (F.col("status") == DELIVERED) & F.col("destination_pincode").isNotNull()
    )
    counts = deliveries.groupBy("destination_pincode").agg(
        F.count("*").alias("estimated_deliveries")
    )
    total = counts.agg(F.sum("estimated_deliveries")).scalar()
    return counts.withColumn("total_deliveries", total).filter(
        F.col("estimated_deliveries") * support_denominator >= F.col("total_deliveries")
    )
