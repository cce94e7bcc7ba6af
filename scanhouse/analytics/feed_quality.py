"""Data quality reports for the incoming feed, by batch and delivery partner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanhouse.functions.rules import is_quarantined, quarantine_rules
from scanhouse.functions.values import nan_as_null, percent
from scanhouse.operators.json_lines import object_keys
from scanhouse.schemas import EVENT_FIELDS


def raw_schema_drift(lines: DataFrame) -> DataFrame:
    """Count objects with and without each top-level JSON key per batch, and report the key's first batch."""
    # Append a null key to every object to get the batch total without parsing twice.
    fields = object_keys(lines).select(
        "batch_date", F.explode(F.array_append("keys", None)).alias("field_name")
    )
    counts = fields.groupBy("batch_date", "field_name").agg(
        F.count("*").alias("present_count")
    )
    object_count = F.max("present_count").over(Window.partitionBy("batch_date"))
    return counts.withColumns(
        {
            "absent_count": object_count - F.col("present_count"),
            "is_known": F.col("field_name").isin(*EVENT_FIELDS),
            "first_seen": F.min("batch_date").over(Window.partitionBy("field_name")),
        }
    ).dropna(subset="field_name")


def raw_column_profile(events: DataFrame) -> DataFrame:
    """Profile each event field per batch: row count, null count, exact distinct count and max string length."""
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    stringified = events.withColumn(
        "weight_kg", (nan_as_null(F.col("weight_kg")) + 0.0).cast("string")
    )
    values = stringified.unpivot(
        "batch_date", list(EVENT_FIELDS), "column_name", "value"
    )
    return (
        values.groupBy("batch_date", "column_name", "value")
        .count()
        .groupBy("batch_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.when(F.col("column_name") != "weight_kg", F.length("value"))).alias(
                "max_length"
            ),
        )
    )


def quarantine_rate_by_partner(events: DataFrame) -> DataFrame:
    """Count failures of each quarantine rule and compute the overall quarantine rate per batch and partner."""
    return events.groupBy("batch_date", "delivery_partner").agg(
        F.count("*").alias("raw_rows"),
        *(
            F.count_if(is_violated).alias(rule)
            for rule, is_violated in quarantine_rules().items()
        ),
        F.count_if(is_quarantined()).alias("quarantined_rows"),
        percent(F.count_if(is_quarantined()), F.count("*")).alias("quarantine_pct"),
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Count processed events by partner and arrival lag in days, with a cumulative percentage."""
    lag_counts = (
        events.dropna(subset="event_date")
        .groupBy(
            "delivery_partner", F.datediff("batch_date", "event_date").alias("lag_days")
        )
        .agg(F.count("*").alias("event_count"))
    )
    window = Window.partitionBy("delivery_partner")
    cumulative = F.sum("event_count").over(window.orderBy("lag_days"))
    total = F.sum("event_count").over(window)
    return lag_counts.withColumn("cumulative_pct", percent(cumulative, total))
