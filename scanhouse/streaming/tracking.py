"""Live tables with one row per shipment."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.functions.times import epoch_micros, from_epoch_micros
from scanhouse.functions.values import has_status, event_time_if_status
from scanhouse.operators.dedupe import arrival_order, last_per_key
from scanhouse.operators.skew import lookup_join
from scanhouse.runtime import run_concurrently
from scanhouse.schemas import (
    BIGINT,
    DELIVERED,
    PICKED_UP,
    STRING,
    UTC_TIMESTAMP,
    build_schema,
)
from scanhouse.sources.files import staged
from scanhouse.sources.versions import VersionedOutput
from scanhouse.streaming.day_log import DailyPartitionedLog
from scanhouse.streaming.events import EventTable, get_trackable_scans
from scanhouse.streaming.live_table import LiveTable


class ShipmentStatus(EventTable):
    """Each shipment's latest event by event time, with ties broken by latest arrival.

    The table is large, so micro-batches avoid reading it. Each one upserts the latest new event and the
    new event count per shipment. Merging then keeps the latest event and sums the counts.
    """

    schema = build_schema(
        shipment_id=STRING,
        status=STRING,
        hub_code=STRING,
        delivery_partner=STRING,
        last_event_time=UTC_TIMESTAMP,
        event_count=BIGINT,
    )
    key = ("shipment_id",)

    def fold(self, events: DataFrame, batch_id: int) -> None:
        latest_events = last_per_key(
            events,
            self.key,
            ["event_time", *arrival_order(events)],
            event_count=F.count("*"),
        )
        self.upsert(
            latest_events.withColumnRenamed("event_time", "last_event_time"), batch_id
        )

    def merge(self, changes: DataFrame) -> DataFrame:
        renamed_df = changes.withColumnRenamed("event_count", "events")
        return last_per_key(
            renamed_df,
            self.key,
            ["last_event_time", "micro_batch"],
            event_count=F.sum("events"),
        )


class DeliveryDeadlines(LiveTable):
    """Delivery outcome of each picked-up shipment: ``on_time``, ``late``, ``pending`` or ``overdue``.

    The feed's maximum event time serves as the current time. State per shipment has a fixed size: the first
    pickup and the first and last delivery. This identifies the matching delivery unless the pickup falls
    between those two deliveries, in which case that date range is looked up in a log of delivery times.
    """

    schema = build_schema(
        shipment_id=STRING,
        picked_up_at=UTC_TIMESTAMP,
        delivered_at=UTC_TIMESTAMP,
        outcome=STRING,
    )
    key = ("shipment_id",)

    def __init__(
        self, spark: SparkSession, root: str, snapshot_every: int = 100, hours: int = 72
    ):
        super().__init__(spark, root, snapshot_every)
        self.hours = hours
        self._deliveries = DailyPartitionedLog(
            self.root / "deliveries",
            build_schema(shipment_id=STRING, event_time=UTC_TIMESTAMP),
        )
        self._pending = VersionedOutput(self.root / "pending", self.schema)

    def follow(self, feed: DataFrame) -> DataFrame:
        """Union the stateful aggregates (a global ``clock`` and one per ``shipment``) with each ``delivery`` row."""
        scans = get_trackable_scans(feed)
        event_time = F.col("event_time")
        is_milestone = F.col("status").isin(PICKED_UP, DELIVERED)
        kind = F.explode(
            F.when(is_milestone, F.lit(["clock", "shipment"])).otherwise(
                F.lit(["clock"])
            )
        )
        aggregates = (
            scans.withColumn("kind", kind)
            .groupBy(
                "kind",
                F.when(F.col("kind") == "shipment", F.col("shipment_id")).alias(
                    "shipment_id"
                ),
            )
            .agg(
                F.min(event_time_if_status(PICKED_UP)).alias("picked_up_at"),
                F.min(event_time_if_status(DELIVERED)).alias("first_delivery"),
                F.max(event_time_if_status(DELIVERED)).alias("last_delivery"),
                F.max(event_time).alias("event_time"),
            )
        )
        deliveries = scans.filter(has_status(DELIVERED)).select(
            F.lit("delivery").alias("kind"), "shipment_id", event_time
        )
        return aggregates.unionByName(deliveries, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Materialize ``batch_df`` before processing it, since every action on it would rerun the state update."""
        with staged(batch_df, "deadlines") as updates:
            self._judge(updates, batch_id)

    def _judge(self, updates: DataFrame, batch_id: int) -> None:
        """Evaluate outcomes for updated shipments and for pending ones, whose deadline may have passed."""
        is_delivery = F.col("kind") == "delivery"
        needs_lookup = _pickup_between_deliveries()
        max_event_micros, delivery_days, *lookup_date_range = updates.agg(
            epoch_micros(F.max("event_time")),
            F.collect_set(F.when(is_delivery, F.col("event_time").cast("date"))),
            F.min(F.when(needs_lookup, F.col("picked_up_at").cast("date"))),
            F.max(F.when(needs_lookup, F.col("last_delivery").cast("date"))),
        ).first()
        if max_event_micros is None:
            return
        self._deliveries.append(updates.filter(is_delivery).distinct(), delivery_days)
        updated_shipments = self._match_deliveries(
            updates.filter("kind = 'shipment' AND picked_up_at IS NOT NULL"),
            *lookup_date_range
        )
        _, pending = self._pending.latest(before=batch_id)
        unchanged_pending = pending.join(
            updated_shipments, "shipment_id", "left_anti"
        ).withColumnRenamed("outcome", "stored_outcome")
        outcomes = unchanged_pending.unionByName(
            updated_shipments, allowMissingColumns=True
        ).withColumn("outcome", self._outcome(max_event_micros))
        run_concurrently(
            self.root.spark,
            lambda: self.upsert(
                outcomes.filter(~F.equal_null("outcome", "stored_outcome")), batch_id
            ),
            lambda: self._pending.write(
                batch_id, outcomes.filter(F.col("outcome") == "pending")
            ),
        )

    def _match_deliveries(
        self, shipments: DataFrame, start_date: date | None, end_date: date | None
    ) -> DataFrame:
        """Return each shipment's ``picked_up_at`` and ``delivered_at``, its first delivery at or after the pickup."""

        def time_if_after_pickup(time_column: str) -> Column:
            return F.when(
                F.col(time_column) >= F.col("picked_up_at"), F.col(time_column)
            ).alias("delivered_at")

        matched = shipments.select(
            "shipment_id", "picked_up_at", time_if_after_pickup("first_delivery")
        )
        if start_date is None:
            return matched
        unresolved = shipments.filter(_pickup_between_deliveries()).select(
            "shipment_id", "picked_up_at"
        )
        candidates = lookup_join(
            self._deliveries.read_between(start_date, end_date),
            unresolved,
            self.key,
            "event_time",
        )
        matched = matched.union(
            candidates.select(
                "shipment_id", "picked_up_at", time_if_after_pickup("event_time")
            )
        )
        return matched.groupBy("shipment_id", "picked_up_at").agg(
            F.min("delivered_at").alias("delivered_at")
        )

    def _outcome(self, max_event_micros: int) -> Column:
        deadline = F.col("picked_up_at") + F.make_dt_interval(hours=F.lit(self.hours))
        return (
            F.when(F.col("delivered_at") <= deadline, "on_time")
            .when(F.col("delivered_at").isNotNull(), "late")
            .when(from_epoch_micros(F.lit(max_event_micros)) > deadline, "overdue")
            .otherwise("pending")
        )


def _pickup_between_deliveries() -> Column:
    pickup_time = F.col("picked_up_at")
    return (
        (F.col("kind") == "shipment")
        & (F.col("first_delivery") < pickup_time)
        & (pickup_time <= F.col("last_delivery"))
    )
