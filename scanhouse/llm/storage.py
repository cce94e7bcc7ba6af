"""Storage helpers for tables whose rows are packed arrays of several megabytes each."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from scanhouse.runtime import session_settings

# Values are already compressed, and row groups must be flushed every few rows to stay small.
_LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def large_row_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer tuned for large rows. The write fails if the output directory already exists."""
    return rows.write.format("parquet").options(**_LARGE_ROW_OPTIONS)


def write_bucketed(rows: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``rows`` to a new directory, bucketed by ``key``, and read them back with :func:`read_bucketed`."""
    spark = rows.sparkSession
    table_name = _temp_table_name()
    large_row_writer(rows).bucketBy(buckets, key).option("path", path).saveAsTable(
        table_name
    )
    spark.sql(f"DROP TABLE {table_name}")
    return read_bucketed(
        spark, path, rows.schema.toDDL().replace(" NOT NULL", ""), key, buckets
    )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read a bucketed table so Spark can group and join it by ``key`` without a shuffle.

    Spark only reads bucketing metadata from the catalog, so this registers an external table and drops it
    immediately. Dropping an external table leaves its data files intact.
    """
    table_name = _temp_table_name()
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = (
        f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    spark.sql(f"CREATE TABLE {table_name} ({schema}) USING parquet {storage_clause}")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files as each write finishes, instead of waiting for GC."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _temp_table_name() -> str:
    return f"scanhouse_{uuid.uuid4().hex}"
