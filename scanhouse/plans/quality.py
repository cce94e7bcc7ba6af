"""Read-only data quality reports on the inputs and the star schema in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.analytics import audits, feed_quality, load_checks
from scanhouse.sources.tables import Tables


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys in each batch to detect schema drift, such as added or removed fields."""
    return feed_quality.raw_schema_drift(Tables(spark, data_dir).raw_lines)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and maximum length of each event field, per batch."""
    return feed_quality.raw_column_profile(Tables(spark, data_dir).raw_events)


def quarantine_rate_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarantine rates by delivery partner, batch and reason."""
    return feed_quality.quarantine_rate_by_partner(Tables(spark, data_dir).raw_events)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each partner's arrival lag in days, to help determine when a day's data is complete."""
    return feed_quality.late_arrival_profile(Tables(spark, data_dir).processed_events)


def batch_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, quarantined, deduplicated and inserted per daily run, or report the stage that failed."""
    tables = Tables(spark, data_dir)
    return load_checks.batch_run_counts(tables.raw_records, tables.facts)


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all values in the processed batches that violate warehouse constraints."""
    return load_checks.load_violations(Tables(spark, data_dir).processed_events)


def hub_city_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that map one hub to multiple cities, which would fail the hub upsert."""
    tables = Tables(spark, data_dir)
    return load_checks.hub_city_conflicts(tables.processed_events, tables.hubs)


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find re-sent events that differ from the stored fact. A first-write-wins load ignores these corrections."""
    tables = Tables(spark, data_dir)
    return load_checks.conflicting_resends(
        tables.processed_events, tables.facts, tables.hubs, tables.partners
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with referential integrity violations or inconsistent values, which file storage does not prevent."""
    tables = Tables(spark, data_dir)
    return audits.warehouse_integrity_audit(
        tables.facts, tables.hubs, tables.partners, tables.dates
    )


def warehouse_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find star schema rows that violate not-null, length or unique constraints, for example after a bulk load."""
    return audits.warehouse_constraint_audit(Tables(spark, data_dir))
