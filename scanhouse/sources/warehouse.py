"""The star schema stored as four Parquet tables under one root directory."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse.operators.surrogate_keys import with_surrogate_keys
from scanhouse.runtime import run_concurrently, new_scratch_path
from scanhouse.schemas import FACT_TABLE, FACTS, BOOLEAN, HUB_TABLE, HUBS, STAR_SCHEMA
from scanhouse.sources.files import Folder
from scanhouse.sources.frames import (
    create_append_writer,
    rebalance_by_partition,
    read_parquet,
    union_all,
)
from scanhouse.sources.partitioned import PartitionedTable
from scanhouse.sources.star_schema import StarSchema
from scanhouse.sources.versions import VersionedOutput

_METADATA_FILE = "_warehouse.json"
_MAX_IDS_FILE = "_highest_ids.json"
_ARCHIVE_TABLE = "archived_shipment_events"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ID_COLUMNS = ("event_id", "hub_id", "partner_id")

# Facts are partitioned by date_key. The few whose date_key differs from their event_time date go under
# misdated=true, so a lookup by event time only scans that day's partition and the misdated ones.
_FACT_PARTITION_COLUMNS = ("misdated", "date_key")
_STORED_FACT_SCHEMA = StructType(list(FACTS)).add("misdated", BOOLEAN)
# Sorted files let Parquet statistics skip pages when a query filters on hub or status.
_FACT_SORT_COLUMNS = ("hub_id", "status", "shipment_id", "event_time")


class Warehouse(StarSchema):
    """The fact table and its hub, partner and date dimensions. Concurrent writers are not supported.

    Facts, partners and dates are append-only. A hub's city can change, so each write to the hub table
    creates a new version and an interrupted write loses no data. Facts can be moved to an archive,
    which excludes them from reports but keeps them visible to loads.
    """

    def __init__(self, spark: SparkSession, root: str):
        """Open the warehouse at ``root``, which must have been initialized with :meth:`create`."""
        self.spark = spark
        self.root = Folder(spark, root)
        metadata = self.root.read_note(_METADATA_FILE)
        if not metadata:
            raise FileNotFoundError(f"no warehouse has been created in {root}")
        self.snapshot = snapshot_path = metadata["snapshot"]
        self._parent = (
            Warehouse(spark, snapshot_path)
            if snapshot_path and self.exists(spark, snapshot_path)
            else None
        )
        self.fact_files = PartitionedTable(
            self.root / FACT_TABLE,
            _STORED_FACT_SCHEMA,
            _FACT_PARTITION_COLUMNS,
            _FACT_SORT_COLUMNS,
        )
        self._archive = PartitionedTable(
            self.root / _ARCHIVE_TABLE,
            _STORED_FACT_SCHEMA,
            _FACT_PARTITION_COLUMNS,
            _FACT_SORT_COLUMNS,
        )
        self._hub_versions = VersionedOutput(self.root / HUB_TABLE, HUBS)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, snapshot_path: str | None = None
    ) -> "Warehouse":
        """Create the four tables under ``root`` if they do not exist, and open the warehouse.

        ``snapshot_path`` is a directory with a ``<table>.parquet`` for each table, or a warehouse that is not
        being written to. It provides the initial rows, which are read in place and never copied or modified.
        """
        root_dir = Folder(spark, root)
        if not root_dir.read_note(_METADATA_FILE):
            for name in STAR_SCHEMA:
                (root_dir / name).create()
            table_schemas = {
                name: schema.simpleString() for name, schema in STAR_SCHEMA.items()
            }
            root_dir.write_note(
                _METADATA_FILE,
                {
                    "tables": table_schemas,
                    "snapshot": snapshot_path and str(snapshot_path),
                },
            )
        return cls(spark, root)

    @classmethod
    def branch(cls, spark: SparkSession, snapshot_path: str) -> "Warehouse":
        """Create a warehouse in the shared scratch directory, based on ``snapshot_path``, for trial loads."""
        return cls.create(spark, new_scratch_path(spark, "warehouse"), snapshot_path)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return (Folder(spark, root) / _METADATA_FILE).exists()

    def table(self, name: str) -> DataFrame:
        """Return the table's current contents. Later writes are not visible in the returned DataFrame."""
        if name == FACT_TABLE:
            return self.added_facts.union(self._snapshot_rows(name))
        if name == HUB_TABLE:
            version, hubs_df = self._hub_versions.latest()
            return hubs_df if version >= 0 else self._snapshot_rows(name)
        added_df = self.spark.read.schema(STAR_SCHEMA[name]).parquet(
            (self.root / name).path
        )
        return added_df.union(self._snapshot_rows(name))

    @property
    def added_facts(self) -> DataFrame:
        """The facts written to this warehouse, excluding those inherited from its snapshot."""
        return self.fact_files.read().select(*FACTS.names)

    @property
    def archived_facts(self) -> DataFrame:
        """The facts moved from the fact table to the archive."""
        archived_df = self._archive.read().select(*FACTS.names)
        return (
            archived_df.union(self._parent.archived_facts)
            if self._parent
            else archived_df
        )

    @property
    def all_facts(self) -> DataFrame:
        """All loaded facts, including archived ones."""
        return self.facts.union(self.archived_facts)

    def fact_partitions(self) -> list[Folder]:
        """List the fact table's partition directories, normally one per day."""
        return [
            Folder(self.spark, path)
            for path in self.fact_files.folder.find("misdated=*/date_key=*")
        ]

    def facts_near(self, event_dates: Collection[date]) -> DataFrame:
        """Return a superset of the facts, including archived ones, whose ``event_time`` falls on ``event_dates``.

        Partitions for other dates are pruned without listing their files.
        """

        def read_pruned(table: PartitionedTable) -> DataFrame:
            partition_dirs = (table.folder / "misdated=false").existing(
                [f"date_key={event_date}" for event_date in event_dates]
            )
            return table.read(
                partition_dirs + table.folder.existing(["misdated=true"])
            ).select(*FACTS.names)

        snapshot_df = (
            self._parent.facts_near(event_dates)
            if self._parent
            else self._snapshot_rows(FACT_TABLE)
        )
        return union_all(
            [read_pruned(self.fact_files), read_pruned(self._archive), snapshot_df]
        )

    def highest_ids(self) -> dict[str, int]:
        """Return the maximum ``event_id``, ``hub_id`` and ``partner_id`` in the facts, each defaulting to 0.

        Each write caches them in a metadata file, so the facts are scanned only on first use or after a failed write.
        """
        max_ids = self.root.read_note(_MAX_IDS_FILE)
        if not max_ids:
            max_ids = (
                self.all_facts.agg(*_max_id_aggregates(dict.fromkeys(_ID_COLUMNS, 0)))
                .first()
                .asDict()
            )
            self.root.write_note(_MAX_IDS_FILE, max_ids)
        return max_ids

    def copy_from(self, source: StarSchema) -> None:
        """Bulk-insert another star schema, dimensions first, for example to migrate from a database.

        Rows whose primary key already exists are skipped, so an interrupted copy is safe to rerun.
        """

        def copy_table(name: str) -> None:
            primary_key = STAR_SCHEMA[name].names[0]
            existing_df = self.all_facts if name == FACT_TABLE else self.table(name)
            self.bulk_insert(
                name,
                source.table(name).join(
                    existing_df.select(primary_key), primary_key, "left_anti"
                ),
            )

        self.finish_rewrite()
        run_concurrently(
            self.spark,
            *(partial(copy_table, name) for name in STAR_SCHEMA if name != FACT_TABLE),
        )
        copy_table(FACT_TABLE)

    def bulk_insert(self, name: str, df: DataFrame) -> None:
        """Insert rows that already have ids, as is and without validation."""
        df = df.select(*STAR_SCHEMA[name].names).to(STAR_SCHEMA[name])
        if name == FACT_TABLE:
            self.finish_rewrite()
            self._append_facts(self.fact_files.arranged(_with_misdated_flag(df)))
        elif name == HUB_TABLE:
            self.upsert_hubs(df)
        else:
            create_append_writer(df).parquet((self.root / name).path)

    def upsert_hubs(self, updates_df: DataFrame) -> None:
        """Upsert ``updates_df`` by ``hub_id``, writing a new version of the hub table."""
        unchanged_df = self.hubs.join(updates_df, "hub_id", "left_anti")
        self._hub_versions.add(unchanged_df.unionByName(updates_df).hint("rebalance"))

    def add_facts(self, facts_df: DataFrame) -> int:
        """Assign event ids above the current maximum, append the facts, and return the row count."""
        self.finish_rewrite()
        rebalanced_df = rebalance_by_partition(
            _with_misdated_flag(facts_df), *_FACT_PARTITION_COLUMNS
        )
        max_event_id = self.highest_ids()["event_id"]
        return self._append_facts(
            with_surrogate_keys(
                rebalanced_df,
                "event_id",
                max_event_id,
                (*_FACT_PARTITION_COLUMNS, *_FACT_SORT_COLUMNS),
            )
        )

    def move_to_archive(self, facts_df: DataFrame) -> None:
        """Copy stored facts to the archive, skipping those already archived, then delete them from the fact table.

        ``facts_df`` must be a materialized copy, not a lazy read of the files being rewritten. Only the
        partitions for its dates are affected.
        """
        if date_keys := [
            row.date_key
            for row in facts_df.select(F.col("date_key").cast("string"))
            .distinct()
            .collect()
        ]:
            partition_glob = f"misdated=*/date_key={{{','.join(date_key or _NULL_PARTITION for date_key in date_keys)}}}"
            archived_df = self._archive.read(self._archive.folder.find(partition_glob))
            self._archive.append(
                self._archive.arranged(
                    _with_misdated_flag(
                        facts_df.join(archived_df, "event_id", "left_anti")
                    )
                )
            )
            self.fact_files.rewrite(
                self.fact_files.files(partition_glob),
                lambda df: df.join(facts_df, "event_id", "left_anti"),
            )

    def finish_rewrite(self) -> None:
        """Complete any interrupted rewrite of the fact files. The facts cannot be read until it is complete."""
        self.fact_files.finish_rewrite()

    def _append_facts(self, facts_df: DataFrame) -> int:
        observation = Observation()
        facts_df = facts_df.observe(
            observation,
            F.count("*").alias("rows"),
            *_max_id_aggregates(self.highest_ids()),
        )
        self.root.write_note(_MAX_IDS_FILE, {})
        self.fact_files.append(facts_df)
        metrics = observation.get
        self.root.write_note(
            _MAX_IDS_FILE, {column: metrics[column] for column in _ID_COLUMNS}
        )
        return metrics["rows"]

    def _snapshot_rows(self, name: str) -> DataFrame:
        if self._parent:
            return self._parent.table(name)
        return read_parquet(
            self.spark,
            STAR_SCHEMA[name],
            [f"{self.snapshot}/{name}.parquet"] if self.snapshot else [],
        )


def _max_id_aggregates(current_max_ids: dict[str, int]) -> list[Column]:
    return [
        F.greatest(F.max(column), F.lit(current_max_ids[column])).alias(column)
        for column in _ID_COLUMNS
    ]


def _with_misdated_flag(facts_df: DataFrame) -> DataFrame:
    return facts_df.withColumn(
        "misdated", ~F.col("date_key").eqNullSafe(F.col("event_time").cast("date"))
    )
