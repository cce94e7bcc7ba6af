"""Daily per-hub summary table, refreshed incrementally from the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.days import is_in_days
from scanhouse.functions.values import has_status
from scanhouse.schemas import BIGINT, DATE, DELIVERED, STRING, build_schema
from scanhouse.sources.files import Folder
from scanhouse.sources.frames import create_partition_overwrite_writer
from scanhouse.sources.versions import VersionedOutput
from scanhouse.sources.warehouse import Warehouse

_PROGRESS_FILE = "_progress.json"
_KEY_COLUMNS = ("hub_id", "date_key")
_COUNT_COLUMNS = dict.fromkeys(
    ("event_count", "delayed_count", "delivered_count"), BIGINT
)
_HUB_ID_SCHEMA = build_schema(hub_id=BIGINT, date_key=DATE, **_COUNT_COLUMNS)
_SCHEMA = build_schema(
    hub_code=STRING, date_key=DATE, **_COUNT_COLUMNS, added_count=BIGINT
)


class HubDailySummary:
    """Event counts per hub and day, partitioned by day. ``added_count`` counts events added since the initial build.

    The fact table is already deduplicated and its rows are never deleted, so row counts are enough to detect
    changes from any writer. A refresh compares each day's row count, which only requires reading file footers,
    with that of the previous refresh and recomputes only the days that differ. Progress is saved last, so an
    interrupted refresh is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse, root: str):
        self.warehouse = warehouse
        self.root = Folder(warehouse.spark, root)
        self._first_build = VersionedOutput(self.root / "_first_build", _HUB_ID_SCHEMA)

    def read(self) -> DataFrame:
        return (
            self.warehouse.spark.read.schema(_SCHEMA)
            .parquet(self.root.path)
            .select(*_SCHEMA.names)
        )

    def refresh(self) -> list[date]:
        """Recompute stale partitions and return the days that were written."""
        facts = self.warehouse.all_facts.filter(F.isnotnull("date_key"))
        previous_row_counts = self.root.read_note(_PROGRESS_FILE)
        row_counts = dict(facts.groupBy("date_key").count().collect())
        stale_days = sorted(
            day
            for day, count in row_counts.items()
            if previous_row_counts.get(str(day)) != count
        )
        daily_counts = _aggregate_daily_counts(
            facts.filter(is_in_days("date_key", stale_days))
        )
        if is_first_build := self._first_build.latest()[0] < 0:
            self._first_build.add(daily_counts)
        _, baseline = self._first_build.latest()
        if stale_days:
            self._write(baseline if is_first_build else daily_counts, baseline)
        self.root.write_note(
            _PROGRESS_FILE, {str(day): count for day, count in row_counts.items()}
        )
        return stale_days

    def _write(self, daily_counts: DataFrame, baseline: DataFrame) -> None:
        summary = (
            daily_counts.join(
                baseline.select(
                    *_KEY_COLUMNS, F.col("event_count").alias("first_count")
                ),
                list(_KEY_COLUMNS),
                "left",
            )
            .withColumn(
                "added_count", F.col("event_count") - F.zeroifnull("first_count")
            )
            .join(self.warehouse.hubs, "hub_id")
            .select(*_SCHEMA.names)
        )
        # The output has few rows but many partitions, so parallelize the write across all cores.
        parallelism = self.warehouse.spark.sparkContext.defaultParallelism
        create_partition_overwrite_writer(
            summary.repartition(parallelism, "date_key"), "date_key"
        ).parquet(self.root.path)


def _aggregate_daily_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_KEY_COLUMNS).agg(
        F.count("*").alias("event_count"),
        F.count_if("is_delayed").alias("delayed_count"),
        F.count_if(has_status(DELIVERED)).alias("delivered_count"),
    )
