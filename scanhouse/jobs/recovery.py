"""Recovery jobs for records that the daily run would not load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.days import Days, normalize_days, batch_days
from scanhouse.jobs.transform import TransformReport, transform_events
from scanhouse.operators.cleaning import enrich, quarantined_events
from scanhouse.operators.repair import fails_only_weight_rule, with_donor_weights
from scanhouse.runtime import run_concurrently, materialize
from scanhouse.sources.zones import Lake


def decode_and_quarantine_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Decode complete batches, write malformed lines to the malformed zone, and return all decoded rows."""
    decoded = lake.decode(lines).withColumn(
        "line_text", F.when(F.col("is_malformed"), F.col("line_text"))
    )
    decoded = materialize(decoded, "decoded")
    lake.malformed.replace(decoded.filter("is_malformed"), batch_days(decoded))
    return decoded.drop("line_text")


def transform_salvaged(lake: Lake, days: Days = None) -> list[TransformReport]:
    """Recover days blocked by malformed lines by quarantining those lines and transforming the rest."""
    days = normalize_days(days)
    records = decode_and_quarantine_lines(lake, lake.raw.read_lines(days))
    return transform_events(
        lake, records.filter(~F.col("is_malformed")).drop("file_name"), days
    )


def repair_weights(lake: Lake, events: DataFrame) -> DataFrame:
    """Impute weights for events that fail only the weight rule.

    Returns those events with ``donor_seq`` and ``repaired_weight_kg``. Events with a donor are written
    to the repaired zone, ready to load. The quarantine partitions of the given batches are overwritten
    with the rows that remain invalid: those without a donor or with other validation failures.
    """
    attempts = materialize(with_donor_weights(events), "repairs")
    has_donor = F.col("donor_seq").isNotNull()
    repaired = enrich(
        attempts.filter(has_donor).withColumn("weight_kg", F.col("repaired_weight_kg"))
    )
    unrepaired = events.filter(~fails_only_weight_rule()).unionByName(
        attempts.filter(~has_donor).select(*events.columns)
    )
    days = batch_days(events)
    run_concurrently(
        lake.spark,
        lambda: lake.repaired.replace(repaired, days),
        lambda: lake.quarantine.replace(quarantined_events(unrepaired), days),
    )
    return attempts
