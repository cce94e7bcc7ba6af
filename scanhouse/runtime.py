"""Session-level helpers for shared scratch space, checkpointing, configuration and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.app.name": "scanhouse",
    "spark.ui.enabled": "false",
    # One load generates more classes than the default codegen cache holds, so each micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The library also works with any other session, in any time zone."""
    return SparkSession.builder.config(
        map=_SESSION_DEFAULTS | dict(settings or {})
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate data, setting it on the SparkContext if needed.

    It must be accessible to all executors and survive executor loss. On a cluster it must be configured
    with ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="scanhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this library's scratch directory under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scanhouse"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to scratch Parquet and read them back. Use for large results with multiple consumers."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared checkpoint directory. Use for small results or iteration state."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings within a ``with`` block, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
