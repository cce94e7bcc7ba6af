"""Shipment lifecycle analytics over the facts in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.analytics import journeys, shipments
from scanhouse.sources.tables import Tables


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipment with its pickup, delivery, delays and current state."""
    return shipments.shipment_milestones(Tables(spark, data_dir).facts)


def stuck_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undelivered shipments that have not been scanned for three days, with their last known location."""
    tables = Tables(spark, data_dir)
    return shipments.stuck_shipments(tables.facts, tables.hubs, tables.partners)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipment status transitions and their durations."""
    return journeys.status_transitions(Tables(spark, data_dir).facts)


def delivery_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each daily pickup cohort through the in-transit, out-for-delivery and delivered stages."""
    return shipments.delivery_funnel(Tables(spark, data_dir).facts)


def open_shipments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog: counts of shipments opened, delivered and still open."""
    tables = Tables(spark, data_dir)
    return shipments.open_shipments_daily(tables.facts, tables.dates)


def double_scan_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate scans seconds apart, which deduplication on the exact event time misses."""
    return journeys.double_scan_bursts(Tables(spark, data_dir).facts)


def out_of_order_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scans timestamped before the shipment's pickup or after its delivery."""
    return shipments.out_of_order_scans(Tables(spark, data_dir).facts)
