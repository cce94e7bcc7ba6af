"""Transform raw scans into clean, typed events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.functions.rules import is_quarantined, quarantine_reason
from scanhouse.functions.times import parse_event_time
from scanhouse.functions.values import has_status, nan_as_null
from scanhouse.operators.dedupe import arrival_order, first_per_key
from scanhouse.schemas import DELAYED, EVENT_KEY


def valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass every quarantine rule."""
    return events.filter(~is_quarantined())


def quarantined_events(events: DataFrame) -> DataFrame:
    """Return the events that fail a rule, including duplicates, each with its ``quarantine_reason``."""
    return events.filter(is_quarantined()).withColumns(
        {
            "quarantine_reason": quarantine_reason(),
            "weight_kg": nan_as_null(F.col("weight_kg")),
        }
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first valid row per event key and batch, with the row count before deduplication in ``copies``.

    Keys are compared as raw values, so a differently formatted id or time is a different key. Rows to be
    quarantined all pass through, so an invalid first row cannot displace a later valid one.
    """
    order = arrival_order(events)
    keyed_df = events.withColumn("_apart", F.when(is_quarantined(), F.struct(*order)))
    return first_per_key(
        keyed_df, [*EVENT_KEY, "batch_date", "_apart"], order, copies=F.count("*")
    ).drop("_apart")


def enrich(events: DataFrame) -> DataFrame:
    """Parse ``event_time`` as a UTC timestamp (null if unparseable) and add the date, hour and delay flag."""
    return events.withColumn(
        "event_time", parse_event_time(F.col("event_time"))
    ).withColumns(
        {
            "weight_kg": nan_as_null(F.col("weight_kg")),
            "event_date": F.col("event_time").cast("date"),
            "event_hour": F.hour("event_time"),
            "is_delayed": has_status(DELAYED),
        }
    )


def triage(events: DataFrame) -> DataFrame:
    """Enrich all rows from :func:`deduplicate_events`, so both zones and the batch counts come from one pass.

    ``sent_time`` keeps the raw timestamp string for rows that are quarantined or have an unparseable time.
    """
    enriched = enrich(
        deduplicate_events(events).withColumn("sent_time", F.col("event_time"))
    )
    return enriched.withColumn(
        "sent_time",
        F.when(is_quarantined() | F.col("event_time").isNull(), F.col("sent_time")),
    )


def batch_counts(triaged: DataFrame) -> DataFrame:
    """Count records by processing outcome for each ``batch_date`` in the output of :func:`triage`."""
    is_malformed = (
        F.col("is_malformed") if "is_malformed" in triaged.columns else F.lit(False)
    )
    is_valid = ~is_quarantined()
    return triaged.groupBy("batch_date").agg(
        F.sum("copies").alias("raw_rows"),
        F.count_if(is_malformed).alias("malformed_lines"),
        F.count_if(~is_valid & ~is_malformed).alias("quarantined_rows"),
        F.sum(F.col("copies") - 1).alias("duplicate_rows"),
        F.count_if(is_valid).alias("kept_rows"),
        F.count_if(is_valid & F.col("sent_time").isNotNull()).alias("unreadable_times"),
    )
