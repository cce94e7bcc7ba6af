"""Shared helpers for reading and writing tables with a declared schema."""

import secrets
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return (df.withColumns(missing_columns) if missing_columns else df).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def read_parquet(
    spark: SparkSession, schema: StructType, paths: Collection[str], **options: str
) -> DataFrame:
    """Read Parquet data from ``paths``, or return an empty DataFrame if there are no paths."""
    return (
        spark.read.schema(schema).options(**options).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def rebalance_by_partition(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance by output partition, so a small partition goes to one task and a large one is split across tasks."""
    return df.hint("rebalance", *partition_columns)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that commits only its own job's files.

    Hadoop commits the output of every completed task under the job's attempt id, which defaults
    to 0. Without a random id, that would include output left by an earlier job that was killed.
    """
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbits(31)
    )


def create_partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Create a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
    )
