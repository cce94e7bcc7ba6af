"""Data lake jobs run on the inputs in ``data_dir``. Each writes to a new scratch lake and returns its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.days import Days, batch_days
from scanhouse.jobs import recovery
from scanhouse.jobs.transform import (
    is_late_arrival,
    transform_days,
    transform_events,
    transform_late_days,
)
from scanhouse.operators.cleaning import (
    deduplicate_events,
    enrich,
    quarantined_events,
    valid_events,
)
from scanhouse.runtime import eager_checkpoint, new_scratch_path
from scanhouse.schemas import EVENT_KEY, PROCESSED_EVENTS, SOURCE_COLUMNS
from scanhouse.sources.tables import Tables
from scanhouse.sources.zones import DailyPartitionedZone, Lake


def _create_scratch_lake(spark: SparkSession, extra_fields: bool = False) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"), extra_fields)


def _run_transform(
    transform: Callable[[Lake, Days], object], lake: Lake, data_dir: str
) -> DataFrame:
    lines = Tables(lake.spark, data_dir).raw_lines
    lake.raw.land_lines(lines, delivery="feed")
    transform(lake, batch_days(lines))
    return lake.processed.read().drop("ingest_seq", *SOURCE_COLUMNS)


def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw events as JSON lines in daily partitions, one delivery per arrival date, and read them back."""
    raw_zone = _create_scratch_lake(spark).raw
    raw_zone.land(
        Tables(spark, data_dir).raw_events,
        delivery=F.col("landed_at").cast("date").cast("string"),
    )
    return raw_zone.read_events()


def transform_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each day's JSON lines, quarantine invalid records, deduplicate and enrich the rest, and write both."""
    return _run_transform(transform_days, _create_scratch_lake(spark), data_dir)


def transform_salvaged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each day's JSON lines, quarantining malformed lines instead of failing the batch."""
    return _run_transform(
        recovery.transform_salvaged, _create_scratch_lake(spark), data_dir
    )


def carry_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform all batches, preserving fields outside the event schema; return one row per event and extra field."""
    processed = _run_transform(
        transform_days, _create_scratch_lake(spark, extra_fields=True), data_dir
    )
    is_string = F.col("type") == "string"
    return processed.select("batch_date", *EVENT_KEY, F.inline("extra_fields")).select(
        "batch_date",
        *EVENT_KEY,
        F.col("name").alias("field_name"),
        F.col("type").alias("value_type"),
        F.when(is_string, F.col("value")).alias("text_value"),
        F.when(~is_string, F.col("value")).alias("json_value"),
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw events that fail validation, with all failure reasons, for inspection."""
    quarantine = _create_scratch_lake(spark).quarantine
    events = Tables(spark, data_dir).raw_events
    quarantine.replace(quarantined_events(events), batch_days(events))
    return quarantine.read().drop(*SOURCE_COLUMNS)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated, deduplicated and enriched events with occurrence counts, even from batches that would fail."""
    deduplicated = deduplicate_events(
        valid_events(Tables(spark, data_dir).raw_records.drop("is_malformed"))
    )
    return enrich(deduplicated).select(*PROCESSED_EVENTS.names, "copies")


def rerun_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform on-time records, reprocess only batches with late-arriving files, and return row counts per batch."""
    lake = _create_scratch_lake(spark)
    events = Tables(spark, data_dir).raw_records

    def count_by_batch(zone: DailyPartitionedZone, count_col: str) -> DataFrame:
        return zone.read().groupBy("batch_date").agg(F.count("*").alias(count_col))

    transform_events(lake, events.filter(~is_late_arrival()))
    initial_counts = eager_checkpoint(
        count_by_batch(lake.processed, "first_processed_rows")
    )
    transform_late_days(lake, events)
    return (
        events.groupBy("batch_date")
        .agg(F.bool_or(is_late_arrival()).alias("was_rerun"))
        .join(initial_counts, "batch_date", "left")
        .join(count_by_batch(lake.processed, "processed_rows"), "batch_date", "left")
        .join(count_by_batch(lake.quarantine, "quarantined_rows"), "batch_date", "left")
        .fillna(0)
    )


def salvage_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of corrupt JSON-lines files and quarantine the malformed ones."""
    lines = Tables(spark, data_dir).raw_lines.withColumnRenamed(
        "line_seq", "ingest_seq"
    )
    return recovery.decode_and_quarantine_lines(
        _create_scratch_lake(spark), lines
    ).withColumnRenamed("ingest_seq", "line_seq")


def quarantine_weight_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events that fail only the weight rule by imputing the weight from another scan of the same shipment."""
    repair_attempts = recovery.repair_weights(
        _create_scratch_lake(spark), Tables(spark, data_dir).raw_events
    )
    return repair_attempts.select(
        "ingest_seq", "shipment_id", "donor_seq", "repaired_weight_kg"
    )
