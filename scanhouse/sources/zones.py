"""Data lake zones for raw JSON lines and Parquet, each partitioned by batch date."""

import re
from collections.abc import Iterable, Sequence
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse import schemas
from scanhouse.days import batch_days, in_batches
from scanhouse.functions.times import from_epoch_micros
from scanhouse.functions.values import nan_as_null
from scanhouse.operators.json_lines import (
    decode_lines,
    fail_on_malformed,
    with_extra_fields,
)
from scanhouse.runtime import get_shuffle_partitions
from scanhouse.sources.files import Folder, escape_glob
from scanhouse.sources.frames import (
    rebalance_by_partition,
    conform_to_schema,
    create_empty_df,
    read_parquet,
    create_partition_overwrite_writer,
)

_DATE_PARTITION_COLUMNS = ("year", "month", "day")


class MissingPartitionError(FileNotFoundError):
    """Raised when a requested date has no partition in the zone."""


class _BatchDatePartitions:
    """Base class for zones partitioned as ``year=YYYY/month=MM/day=DD`` by batch date, not event date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def folder(self, day: date) -> Folder:
        return (
            self.root / f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )

    def days(self) -> dict[date, int]:
        """Map each partition's date to the modification time reported by the file system."""
        folders = self.root.files(
            "year=[0-9][0-9][0-9][0-9]/month=[0-9][0-9]/day=[0-9][0-9]"
        )
        return {
            date(*map(int, re.findall(r"=(\d+)", folder.path)[-3:])): folder.modified
            for folder in folders
        }

    def missing(self, days: Iterable[date]) -> list[date]:
        """Return the dates in ``days`` that have no partition."""
        return [day for day in days if not self.folder(day).exists()]

    def _paths(self, days: Sequence[date] | None) -> list[str]:
        """Return the paths to read. Explicit partition paths keep Spark from listing the whole zone."""
        if days is None:
            return [self.root.path] if self.root.exists() else []
        if missing := self.missing(days):
            raise MissingPartitionError(
                f"{self.root.path} has no folder for {', '.join(map(str, missing))}"
            )
        return [self.folder(day).path for day in days]


def _with_date_partition_columns(df: DataFrame) -> DataFrame:
    date_str = F.col("batch_date").cast("string")
    return df.withColumns(
        {
            "year": date_str.substr(1, 4),
            "month": date_str.substr(6, 2),
            "day": date_str.substr(9, 2),
        }
    )


class RawZone(_BatchDatePartitions):
    """Landing zone that stores unmodified scans as JSON Lines files.

    A partition holds any number of ``*.json`` files, written by external producers or by :meth:`land`.
    Arrival order within a partition is defined by file path, then by line position.
    """

    # Spark's text writer, used to land lines verbatim, always names its files *.txt.
    _FILE_NAMES = ("*.json", "part-*.txt")
    _READ_OPTIONS = {
        "pathGlobFilter": f"{{{','.join(_FILE_NAMES)}}}",
        "recursiveFileLookup": "true",
    }
    # Spark pads part file numbers to five digits, so larger numbers would sort out of order.
    _MAX_FILES = 100_000

    def land(self, events: DataFrame, delivery: str | Column) -> None:
        """Write the eight event fields of each row, including nulls, to its ``batch_date`` partition.

        Each delivery has its own subfolder per partition. A new delivery preserves existing files, and
        reusing a name overwrites that delivery. Delivery names should sort chronologically.

        JSON supports neither NaN nor infinity. NaN is written as null and infinity as 1e999, which round-trips.
        """
        days_with_infinity = batch_days(
            events.filter(F.col("weight_kg").isin(float("inf"), float("-inf")))
        )
        events = events.withColumn("weight_kg", nan_as_null(F.col("weight_kg")))
        # Spark's JSON writer cannot emit 1e999, so the rare partitions that need it are written as serialized text.
        if days_with_infinity:
            record_json = F.to_json(
                F.struct(*schemas.EVENT_FIELDS), {"ignoreNullFields": "false"}
            )
            text = F.regexp_replace(
                record_json, '"weight_kg":"(-?)Infinity"', r'"weight_kg":$1\1e999'
            )
            lines = events.filter(in_batches(days_with_infinity)).withColumns(
                {"line_seq": F.col("ingest_seq"), "line_text": text}
            )
            self.land_lines(lines, delivery)
            events = events.filter(~in_batches(days_with_infinity))
        writer = self._delivery(events, delivery, "ingest_seq", schemas.EVENT_FIELDS)
        writer.json(self.root.path, ignoreNullFields=False)

    def land_lines(self, lines: DataFrame, delivery: str | Column) -> None:
        """Write raw ``line_text``, even if malformed, using the same layout as :meth:`land`."""
        # On read, a line feed would split the line and a byte order mark (BOM) at the start of a file would be dropped.
        # Replacing LF with CR and prefixing the BOM with a space prevents both without affecting JSON parsing.
        text = F.replace("line_text", F.lit("\n"), F.lit("\r"))
        lines = lines.withColumn(
            "line_text", F.concat_ws("", F.when(text.startswith("\ufeff"), " "), text)
        )
        self._delivery(lines, delivery, "line_seq", ["line_text"]).text(self.root.path)

    def _delivery(
        self,
        df: DataFrame,
        name: str | Column,
        sequence_column: str,
        columns: Sequence[str],
    ) -> DataFrameWriter:
        """Build a delivery's writer. Range partitioning splits a large day into files whose names sort in row order."""
        if isinstance(name, str) and not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"a delivery is named with letters, digits, '_', '.' and '-', not {name!r}"
            )
        partition_columns = [*_DATE_PARTITION_COLUMNS, "delivery"]
        repartition_args = ["batch_date", sequence_column]
        if get_shuffle_partitions(self.spark) > self._MAX_FILES:
            repartition_args.insert(0, self._MAX_FILES)
        partitioned_df = df.withColumn("delivery", F.lit(name)).repartitionByRange(
            *repartition_args
        )
        sorted_df = _with_date_partition_columns(partitioned_df).sortWithinPartitions(
            *partition_columns, sequence_column
        )
        return create_partition_overwrite_writer(
            sorted_df.select(*columns, *partition_columns), *partition_columns
        )

    def read_events(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read ``batch_date`` and the eight event fields for ``days`` (default: all). Malformed lines fail the job."""
        return fail_on_malformed(decode_lines(self.read_lines(days))).select(
            "batch_date", *schemas.EVENT_FIELDS
        )

    def read_lines(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read unparsed lines and their arrival order columns for ``days`` (default: all)."""
        return self.read_files(self._paths(days))

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read specific files or folders in the zone, with the same columns as :meth:`read_lines`."""
        reader = self.spark.read.options(**self._READ_OPTIONS, lineSep="\n")
        return with_ingest_seq(
            _with_source_metadata(reader.text([escape_glob(path) for path in paths]))
        )

    def file_sizes(self, day: date) -> dict[str, int]:
        """Return the size in bytes of each file :meth:`read_lines` reads for ``day``, keyed by ``file_name``."""
        return {
            name: file.bytes
            for name, file in self.folder(day).all_files().items()
            if not re.search(r"(^|/)[_.]", name)
            and any(
                fnmatchcase(name.split("/")[-1], pattern)
                for pattern in self._FILE_NAMES
            )
        }

    def arrivals(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return each file's ``batch_date``, ``file_name`` and ``landed_at`` without reading its contents."""
        files = (
            self.spark.read.format("binaryFile")
            .options(**self._READ_OPTIONS)
            .load(self._paths(days))
        )
        landed_at = from_epoch_micros(F.unix_micros("modificationTime"))
        return files.select(
            _batch_date_from_path(),
            _path_within_partition().alias("file_name"),
            landed_at.alias("landed_at"),
        )


def _partition_relative_path() -> Column:
    """Return the file path starting at ``YYYY/month=MM/day=DD/``."""
    return F.substring_index("_metadata.file_path", "/year=", -1)


def _batch_date_from_path() -> Column:
    path = _partition_relative_path()
    return F.make_date(path.substr(1, 4), path.substr(12, 2), path.substr(19, 2)).alias(
        "batch_date"
    )


def _path_within_partition() -> Column:
    """Return the decoded file path within its date partition. Spark URI-encodes paths, so + is not a space."""
    encoded_path = F.substr(_partition_relative_path(), F.lit(22))
    return F.when(
        encoded_path.contains("%"),
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded_path)


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    relative_path = _path_within_partition()
    return text_df.select(
        _batch_date_from_path(),
        relative_path.alias("file_name"),
        relative_path.alias("source_file"),
        F.col("_metadata.file_block_start").alias("source_offset"),
        F.col("value").alias("line_text"),
    )


def with_ingest_seq(lines: DataFrame) -> DataFrame:
    """Add an ``ingest_seq`` that increases within each file split, if absent. Call this before any shuffle."""
    return (
        lines
        if "ingest_seq" in lines.columns
        else lines.withColumn("ingest_seq", F.monotonically_increasing_id())
    )


class DailyPartitionedZone(_BatchDatePartitions):
    """Parquet zone with an explicit schema, updated by overwriting whole batch date partitions."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (default: all)."""
        return read_parquet(
            self.spark, self.schema, self._paths(days), recursiveFileLookup="true"
        )

    def replace(
        self, df: DataFrame, days: Iterable[date] = (), regroup: bool = True
    ) -> None:
        """Overwrite the batch date partitions present in ``df``, and empty any of ``days`` that have no rows in it.

        With ``regroup=False`` the shuffle is skipped, and each task writes a file for every date it holds.
        """
        observation = Observation()
        df = conform_to_schema(
            rebalance_by_partition(df, "batch_date") if regroup else df, self.schema
        )
        df = df.observe(observation, F.collect_set("batch_date").alias("days"))
        create_partition_overwrite_writer(
            _with_date_partition_columns(df), *_DATE_PARTITION_COLUMNS
        ).parquet(self.root.path)
        for day in set(days) - set(observation.get["days"]):
            self._leave_empty(self.folder(day))

    def _leave_empty(self, folder: Folder) -> None:
        if folder.exists():
            create_empty_df(self.spark, self.schema).write.mode("overwrite").parquet(
                folder.path
            )
        else:
            folder.create()


class Lake:
    """All data lake zones under a common root.

    With ``extra_fields``, processed and quarantined rows store JSON keys outside the event schema in a single
    column of that name. New keys therefore require no schema change or rewrite of existing files.
    """

    def __init__(self, spark: SparkSession, root: str, extra_fields: bool = False):
        self.spark = spark
        self.keeps_extra_fields = extra_fields
        extra_columns = (
            list(schemas.build_schema(extra_fields=schemas.EXTRA_FIELDS))
            if extra_fields
            else []
        )
        self.raw = RawZone(spark, f"{root}/raw")
        self.processed = DailyPartitionedZone(
            spark,
            f"{root}/processed",
            StructType([*schemas.PROCESSED_ZONE, *extra_columns]),
        )
        self.quarantine = DailyPartitionedZone(
            spark,
            f"{root}/quarantine",
            StructType([*schemas.QUARANTINE_ZONE, *extra_columns]),
        )
        self.malformed = DailyPartitionedZone(
            spark, f"{root}/malformed", schemas.MALFORMED_ZONE
        )
        self.rejects = DailyPartitionedZone(
            spark, f"{root}/rejects", schemas.REJECT_ZONE
        )
        self.repaired = DailyPartitionedZone(
            spark, f"{root}/repaired", schemas.REPAIRED_ZONE
        )

    def decode(self, lines: DataFrame) -> DataFrame:
        """Parse JSON lines, including ``extra_fields`` if enabled for this lake."""
        return (
            with_extra_fields(decode_lines(lines))
            if self.keeps_extra_fields
            else decode_lines(lines)
        )
