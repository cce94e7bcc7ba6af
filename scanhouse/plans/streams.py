"""Streaming jobs run on the inputs in ``data_dir``.

The input is replayed in ``num_chunks`` chunks of consecutive days. The job stops after each chunk and
resumes from its checkpoint for the next. The result does not depend on how the input is split.
"""

from pyspark.sql import DataFrame, SparkSession

from scanhouse.operators.facts import named_facts
from scanhouse.runtime import new_scratch_path
from scanhouse.sources.tables import Tables
from scanhouse.sources.warehouse import Warehouse
from scanhouse.sources.zones import RawZone
from scanhouse.streaming.feed import RawFeed
from scanhouse.streaming.hub_monitors import DelayAlerts, RunningDelivered
from scanhouse.streaming.ingest import StreamIngest
from scanhouse.streaming.quality_monitor import QualityMonitor
from scanhouse.streaming.queries import replay_table
from scanhouse.streaming.tracking import DeliveryDeadlines, ShipmentStatus


def stream_ingest(spark: SparkSession, data_dir: str, num_chunks: int = 2) -> DataFrame:
    """Stream incoming JSON-lines files into the warehouse, dead-letter invalid lines, and return the inserted facts."""
    warehouse = Warehouse.branch(spark, data_dir)
    raw_zone = RawZone(spark, new_scratch_path(spark, "raw"))
    ingest = StreamIngest(warehouse, new_scratch_path(spark, "ingest"))
    raw_zone.land_lines(Tables(spark, data_dir).raw_lines, delivery="feed")
    file_sizes = [
        size for day in raw_zone.days() for size in raw_zone.file_sizes(day).values()
    ]
    max_bytes = sum(file_sizes) // num_chunks + max(file_sizes, default=0)
    RawFeed(raw_zone, new_scratch_path(spark, "feed"), max_bytes).catch_up(ingest.start)
    return named_facts(warehouse.added_facts, warehouse.hubs, warehouse.partners).drop(
        "event_id", "hub_city"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Maintain counts of blank, malformed, quarantined and valid lines for each source file."""
    monitor = QualityMonitor(spark, new_scratch_path(spark, "quality"))
    replay_table(Tables(spark, data_dir).raw_lines, monitor.start, num_chunks)
    return monitor.read()


def stream_running_delivered(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Maintain daily and cumulative delivery counts per hub, updating earlier days when late events arrive."""
    tables = Tables(spark, data_dir)
    deliveries = RunningDelivered(spark, new_scratch_path(spark, "delivered"))
    replay_table(tables.raw_events, deliveries.start, num_chunks)
    return deliveries.read_with_cities(tables.hubs)


def stream_delay_alerts(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Emit alerts for hubs with a delay rate of at least 20% over a one-day sliding window."""
    alerts = DelayAlerts(spark, new_scratch_path(spark, "alerts"))
    replay_table(Tables(spark, data_dir).raw_events, alerts.start, num_chunks)
    return alerts.read()


def stream_shipment_status(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Maintain a tracking table with each shipment's current status, handling out-of-order events."""
    tracker = ShipmentStatus(spark, new_scratch_path(spark, "tracking"))
    replay_table(Tables(spark, data_dir).raw_events, tracker.start, num_chunks)
    return tracker.read()


def stream_delivery_deadlines(
    spark: SparkSession, data_dir: str, num_chunks: int = 2
) -> DataFrame:
    """Match pickups to deliveries in the stream and flag shipments that miss a 72-hour deadline."""
    deadlines = DeliveryDeadlines(spark, new_scratch_path(spark, "deadlines"))
    replay_table(Tables(spark, data_dir).raw_events, deadlines.start, num_chunks)
    return deadlines.read()
