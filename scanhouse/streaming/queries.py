"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanhouse.days import batch_days
from scanhouse.runtime import is_local_mode, session_settings, get_shuffle_partitions
from scanhouse.sources.files import working_folder

# Late data is never dropped, so aggregation state is unbounded. Use RocksDB to keep it on disk instead of the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, resuming from ``checkpoint_path``.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it processes
    the available data and stops. State store settings already set on the session take precedence.
    """
    spark = stream_df.sparkSession
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    settings = {
        name: value
        for name, value in _STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and local mode gains nothing from more than one per core.
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def split_by_batch_date(df: DataFrame, count: int) -> list[DataFrame]:
    """Split ``df`` into at most ``count`` chunks of consecutive batch dates, oldest first."""
    days = batch_days(df)
    day_chunks = (
        days[len(days) * i // count : len(days) * (i + 1) // count]
        for i in range(count)
    )
    return [
        df.filter(F.col("batch_date").between(chunk[0], chunk[-1]))
        for chunk in day_chunks
        if chunk
    ]


def replay_table(
    df: DataFrame,
    query_starter: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 1,
) -> None:
    """Replay stored batches through a new streaming job, which ``query_starter`` resumes for each chunk of dates.

    Each chunk is written to the feed folder only after the previous one has been processed, because
    the file source orders files by modification time, which is nondeterministic with parallel writers.
    """
    spark = df.sparkSession
    with working_folder(spark, "feed") as feed_folder:
        for chunk in split_by_batch_date(df, num_chunks):
            chunk.write.mode("append").parquet(feed_folder.path)
            query_starter(
                spark.readStream.schema(df.schema).parquet(feed_folder.path)
            ).awaitTermination()
