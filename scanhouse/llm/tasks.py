"""Helpers for running this package's Python code on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.runtime import new_scratch_path
from scanhouse.sources.files import Folder

BATCH_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 64
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    scratch_dir = Folder(spark, new_scratch_path(spark, "code"))
    zip_name = f"{package_dir.name}-modules.zip"
    scratch_dir.write_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(f"{scratch_dir.path}/{zip_name}")
    _shipped_app_ids.add(sc.applicationId)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, preserving order and emitting a batch as soon as ``column`` reaches ``size`` bytes."""
    buffered, remaining_bytes = [], size
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        first_row, consumed_bytes = 0, 0
        while (
            last_row := int(
                np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes)
            )
        ) < len(batch):
            yield pa.concat_batches([*buffered, batch[first_row : last_row + 1]])
            buffered = []
            remaining_bytes = size
            first_row = last_row + 1
            consumed_bytes = cumulative_bytes[last_row]
        if first_row < len(batch):
            # Copy the remaining rows, since a slice would keep the whole input batch in memory.
            buffered.append(batch.take(np.arange(first_row, len(batch))))
            remaining_bytes -= cumulative_bytes[-1] - consumed_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches with about ``batch_bytes`` in the ``text`` column. Longer texts are not split."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_bytes(batches, "text", batch_bytes)),
        schema,
    )


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in size-bounded batches."""
    ship_library(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", BATCH_BYTES
        )
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return F.arrow_udf(apply_in_batches, return_type)
