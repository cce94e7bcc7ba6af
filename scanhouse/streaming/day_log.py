"""Log for data that a stream must retain indefinitely, kept on shared storage instead of in the state store."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse.schemas import DATE
from scanhouse.sources.files import Folder
from scanhouse.sources.frames import conform_to_schema
from scanhouse.sources.partitioned import PartitionedTable

SMALL_FILES_CONF_KEY = "spark.scanhouse.smallFilesPerDay"


class DailyPartitionedLog:
    """Append-only log partitioned by the date of ``event_time``. Files are listed only for the requested dates.

    Every micro-batch adds files, so a partition is compacted once it has too many small files.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self.schema = schema
        self._table = PartitionedTable(
            folder, StructType(list(schema)).add("day", DATE), ["day"]
        )

    def read(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for ``days``."""
        self._table.finish_rewrite()
        return self._table.read(
            self._table.folder.existing([f"day={day}" for day in days])
        ).drop("day")

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        partition_days = (
            path.rpartition("=")[2] for path in self._table.folder.find("day=*")
        )
        return self.read(
            [day for day in partition_days if str(start_date) <= day <= str(end_date)]
        )

    def append(self, df: DataFrame, days: Collection[date]) -> None:
        """Append ``df``, whose event dates must be in ``days``, and compact those partitions if needed."""
        if days:
            dated_df = conform_to_schema(df, self.schema).withColumn(
                "day", F.col("event_time").cast("date")
            )
            self._table.append(self._table.arranged(dated_df))
            max_small_files = int(df.sparkSession.conf.get(SMALL_FILES_CONF_KEY, "8"))
            self._table.rewrite(
                self._table.small_files(
                    f"day={{{','.join(map(str, days))}}}", tolerated=max_small_files
                )
            )
