"""Deduplicate a stream of raw scans so that each event is processed exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.functions.times import parse_event_time
from scanhouse.functions.values import normalize_uuid, expand_struct_once
from scanhouse.operators.cleaning import valid_events
from scanhouse.operators.facts import first_arrivals
from scanhouse.operators.history import count_by_day, not_among, possible_matches
from scanhouse.runtime import cached
from scanhouse.schemas import EVENT_KEY, EVENT_LOG
from scanhouse.sources.files import Folder
from scanhouse.sources.zones import with_ingest_seq
from scanhouse.streaming.day_log import DailyPartitionedLog
from scanhouse.streaming.live_table import LiveTable


def get_trackable_scans(feed: DataFrame) -> DataFrame:
    """Return valid scans that have a complete event key, with normalized shipment IDs and UTC event times."""
    parsed_columns = {
        "shipment_id": normalize_uuid(F.col("shipment_id")),
        "event_time": parse_event_time(F.col("event_time")),
    }
    other_columns = [name for name in feed.columns if name not in parsed_columns]
    parsed_struct = F.struct(
        *(column.alias(name) for name, column in parsed_columns.items())
    )
    return (
        valid_events(feed)
        .select(*other_columns, expand_struct_once(parsed_struct))
        .dropna(subset=list(EVENT_KEY))
    )


class EventLog:
    """Deduplication log that stores the first occurrence of each event as date-partitioned Parquet.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict keys from Spark's state
    store, and the state would grow as large as the feed. The log also grows, but it is on shared storage,
    and each micro-batch reads only the partitions for its own event dates.
    """

    def __init__(self, folder: Folder):
        self._log = DailyPartitionedLog(folder, EVENT_LOG)

    def admit(self, scans: DataFrame, batch_id: int) -> DataFrame:
        """Log and return the events in ``scans`` that were not seen in an earlier micro-batch.

        Idempotent: a replay appends only the missing events and returns the same result as the first attempt.
        """
        logged_columns = [name for name in scans.columns if name in EVENT_LOG.names]
        with cached(first_arrivals(scans.select(*logged_columns))) as unique_events:
            counts_by_day = count_by_day(unique_events)
            new_events = not_among(
                unique_events,
                possible_matches(
                    self._log.read(counts_by_day), unique_events, counts_by_day
                ),
            )
            self._log.append(
                new_events.withColumn("micro_batch", F.lit(batch_id)), counts_by_day
            )
        return self._log.read(counts_by_day).filter(F.col("micro_batch") == batch_id)


class EventTable(LiveTable):
    """Live table over raw scans that processes each event once, regardless of duplicates or late arrival."""

    def __init__(self, spark: SparkSession, root: str, snapshot_every: int = 100):
        super().__init__(spark, root, snapshot_every)
        self._log = EventLog(self.root / "events")

    @abstractmethod
    def fold(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the rows derived from a micro-batch's new events."""

    def follow(self, feed: DataFrame) -> DataFrame:
        return get_trackable_scans(feed)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.fold(self._log.admit(with_ingest_seq(batch_df), batch_id), batch_id)
