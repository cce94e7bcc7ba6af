"""Live delivery counts and delay alerts per hub. Table size depends on the number of hubs and the time span."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.functions.values import has_status, percent
from scanhouse.schemas import (
    BIGINT,
    DATE,
    DELAYED,
    DELIVERED,
    PERCENT,
    STRING,
    UTC_TIMESTAMP,
    build_schema,
)
from scanhouse.streaming.events import EventTable

_ACTIVE_ALERT_STATES = ("raised", "updated")


class RunningDelivered(EventTable):
    """Event and delivery counts per hub and UTC day, with the hub's running total of deliveries."""

    schema = build_schema(
        hub_code=STRING,
        event_date=DATE,
        event_count=BIGINT,
        delivered_today=BIGINT,
        running_delivered=BIGINT,
    )
    key = ("hub_code", "event_date")

    def fold(self, events: DataFrame, batch_id: int) -> None:
        """Upsert the daily counts, along with any later days whose running total changed due to a late event."""
        batch_counts = events.groupBy(
            "hub_code", F.col("event_time").cast("date").alias("event_date")
        ).agg(
            F.count("*").alias("event_count"),
            F.count_if(has_status(DELIVERED)).alias("delivered_today"),
        )
        daily_counts = (
            batch_counts.unionByName(
                self.rows_before(batch_id), allowMissingColumns=True
            )
            .groupBy(*self.key)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("delivered_today").alias("delivered_today"),
                F.max("running_delivered").alias("stored_total"),
                F.bool_or(F.col("micro_batch").isNull()).alias("has_news"),
            )
        )
        running_total = F.sum("delivered_today").over(
            Window.partitionBy("hub_code").orderBy("event_date")
        )
        changes = daily_counts.withColumn("running_delivered", running_total).filter(
            "has_news OR running_delivered <> stored_total"
        )
        self.upsert(changes, batch_id)

    def read_with_cities(self, hubs: DataFrame) -> DataFrame:
        """Return the table joined with each hub's current city, which is null for codes missing from ``hubs``."""
        metric_columns = [name for name in self.schema.names if name not in self.key]
        return (
            self.read()
            .join(hubs, "hub_code", "left")
            .select(*self.key, "hub_city", *metric_columns)
        )


class DelayAlerts(EventTable):
    """Alerts for sliding windows in which a hub's percentage of delayed events meets or exceeds a threshold."""

    schema = build_schema(
        hub_code=STRING,
        window_start=UTC_TIMESTAMP,
        event_count=BIGINT,
        delayed_count=BIGINT,
        delay_pct=PERCENT,
        action=STRING,
    )
    key = ("hub_code", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        snapshot_every: int = 100,
        threshold_pct: int = 20,
        length: str = "24 hours",
        slide: str = "6 hours",
    ):
        super().__init__(spark, root, snapshot_every)
        self.threshold_pct = threshold_pct
        self.length = length
        self.slide = slide

    def fold(self, events: DataFrame, batch_id: int) -> None:
        """Upsert window counts and alerts. All windows are kept, as a late event may push one over the threshold."""
        batch_counts = (
            events.select(
                "hub_code", "status", F.window("event_time", self.length, self.slide)
            )
            .groupBy("hub_code", F.col("window.start").alias("window_start"))
            .agg(
                F.count("*").alias("new_events"),
                F.count_if(has_status(DELAYED)).alias("new_delays"),
            )
        )
        window_counts = batch_counts.join(
            self.rows_before(batch_id), list(self.key), "left"
        ).withColumns(
            {
                "event_count": F.col("new_events") + F.zeroifnull("event_count"),
                "delayed_count": F.col("new_delays") + F.zeroifnull("delayed_count"),
            }
        )
        meets_threshold = (
            F.col("delayed_count") * 100 >= F.col("event_count") * self.threshold_pct
        )
        was_active = F.col("action").isin(*_ACTIVE_ALERT_STATES)
        action = (
            F.when(meets_threshold & was_active, "updated")
            .when(meets_threshold, "raised")
            .when(was_active, "withdrawn")
        )
        delay_pct = percent(F.col("delayed_count"), F.col("event_count"))
        self.upsert(
            window_counts.withColumns({"delay_pct": delay_pct, "action": action}),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return (
            super()
            .read()
            .filter(F.col("action").isin(*_ACTIVE_ALERT_STATES))
            .drop("action")
        )

    def history(self) -> DataFrame:
        """Return every alert change with its ``micro_batch`` and ``action`` (raised, updated or withdrawn)."""
        return super().history().dropna(subset="action")
