"""Read tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.operators.json_lines import decode_lines
from scanhouse.operators.skew import lookup_join
from scanhouse.runtime import materialize
from scanhouse.schemas import INPUT_TABLES, RAW_EVENTS, SOURCE_COLUMNS, STAR_SCHEMA
from scanhouse.sources.frames import conform_to_schema
from scanhouse.sources.star_schema import StarSchema
from scanhouse.sources.warehouse import Warehouse
from scanhouse.sources.zones import Lake

# monotonically_increasing_id() stores the row counter in this many low bits, with the partition id above them.
_COUNTER_BITS = 33


class Tables(StarSchema):
    """A directory with one ``<table>.parquet`` file or subdirectory per table, read with the declared schemas.

    The directory may instead be the root of a :class:`Warehouse`, a :class:`Lake`, or both. The warehouse
    then provides the star schema, and the lake provides the raw lines, raw events and processed events,
    numbered in processing order. An event's ``landed_at`` is the modification time of its source file.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._warehouse = (
            Warehouse(spark, self.folder)
            if Warehouse.exists(spark, self.folder)
            else None
        )
        self._lake = Lake(spark, self.folder)

    def table(self, name: str) -> DataFrame:
        if self._warehouse and name in STAR_SCHEMA:
            return self._warehouse.table(name)
        if (
            name in ("raw_lines", "raw_events", "processed_events")
            and self._lake.raw.root.exists()
        ):
            return conform_to_schema(self._from_lake(name), INPUT_TABLES[name])
        return self.spark.read.schema((STAR_SCHEMA | INPUT_TABLES)[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def raw_events(self) -> DataFrame:
        """The raw events. Raises ``ValueError`` if the lake has a malformed line, since its event is unknown."""
        return self.table("raw_events")

    @property
    def raw_records(self) -> DataFrame:
        """The raw events as input to the transform, including a lake's malformed lines flagged ``is_malformed``."""
        if self._lake.raw.root.exists():
            return self._lake_records().select(*RAW_EVENTS.names, "is_malformed")
        return self.raw_events.withColumn("is_malformed", F.lit(False))

    @property
    def raw_lines(self) -> DataFrame:
        return self.table("raw_lines")

    @property
    def processed_events(self) -> DataFrame:
        return self.table("processed_events")

    @property
    def region_changes(self) -> DataFrame:
        return self.table("hub_region_changes")

    def _from_lake(self, name: str) -> DataFrame:
        if name == "processed_events":
            return self._in_arrival_order(self._lake.processed.read())
        if name == "raw_lines":
            lines_df = materialize(self._lake.raw.read_lines(), "lines")
            return self._in_arrival_order(lines_df).withColumnRenamed(
                "ingest_seq", "line_seq"
            )
        records_df = self._lake_records()
        if (
            malformed_row := records_df.filter("is_malformed")
            .select("batch_date", "file_name")
            .first()
        ):
            raise ValueError(
                f"a line in {malformed_row.file_name} of {malformed_row.batch_date} is malformed; see salvage_raw_lines"
            )
        return records_df

    def _lake_records(self) -> DataFrame:
        records_df = decode_lines(self._lake.raw.read_lines()).drop("line_text")
        return self._in_arrival_order(materialize(records_df, "records"))

    def _in_arrival_order(self, df: DataFrame) -> DataFrame:
        """Add ``landed_at`` and renumber ``ingest_seq`` to increase globally rather than only within a file split."""
        split_columns = ["batch_date", *SOURCE_COLUMNS]
        join_key = (
            F.struct(F.xxhash64(*split_columns), F.hash(*split_columns))
            .cast("struct<high: long, low: int>")
            .alias("stretch")
        )
        arrivals_df = self._lake.raw.arrivals().withColumnRenamed(
            "file_name", "source_file"
        )
        splits_df = (
            df.select(*split_columns)
            .distinct()
            .join(arrivals_df, split_columns[:2], "left")
        )
        # An unpartitioned window is acceptable here because there is only one row per file split.
        split_rank = F.row_number().over(Window.orderBy(*split_columns)).cast("long")
        split_ranks_df = splits_df.select(
            join_key, "landed_at", split_rank.alias("rank")
        )
        global_seq = F.shiftleft("rank", _COUNTER_BITS) + F.col("ingest_seq") % (
            1 << _COUNTER_BITS
        )
        ranked_df = lookup_join(
            df.select("*", join_key),
            split_ranks_df,
            ["stretch"],
            spread_by="ingest_seq",
        )
        return ranked_df.withColumn(
            "ingest_seq",
            F.when(F.isnull("source_file"), F.col("ingest_seq")).otherwise(global_seq),
        )
