"""Store a tokenized corpus as a single Simple-8b encoded stream of token IDs, ordered by ``doc_id``.

The stream is split into *frames* of whole documents. Parquet is the container format, with one row per frame,
so the files work on any storage Spark can write to and task retries leave no partial output.
Each frame is self-describing:

``part``, ``part_start``
    The frame's range partition and its token offset within that partition.
``n_ids``, ``doc_ids``, ``doc_lengths``
    The frame's token count, document IDs and per-document token counts.
``block_ids``, ``escape_from``, ``words``, ``word_offsets``, ``escapes``, ``escape_offsets``
    The token IDs, encoded by :mod:`scanhouse.llm.simple8b` as little-endian 64-bit words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.llm import simple8b
from scanhouse.llm.arrays import binary_column, lengths_to_offsets, list_column
from scanhouse.llm.storage import large_row_writer
from scanhouse.llm.tasks import BATCH_BYTES, map_partitions, rebatch_by_bytes
from scanhouse.llm.tokenizing import TOKEN_ID_DTYPE, SharedTokenizer

_FRAME_SCHEMA = (
    "part int, part_start long, n_ids long, doc_ids array<long>, doc_lengths array<long>, block_ids long, "
    "escape_from long, words binary, word_offsets array<int>, escapes binary, escape_offsets array<int>"
)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    block_ids: int = 512,
    escape_from: int = (1 << 15) - 1,
    frame_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the token IDs to a new directory in ``doc_id`` order.

    Each frame covers about ``frame_bytes`` of text; longer texts are not split. Null or empty text yields only
    the EOS token. All rows are written: a null ``doc_id`` sorts first, and rows sharing a ``doc_id`` are
    ordered by a hash of their text. Other columns are ignored. Empty input yields an empty stream.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in rebatch_by_bytes(batches, "text", frame_bytes):
            ids, lengths = tokenizer.encoder().encode(batch["text"], eos_id)
            streams = simple8b.encode(ids, block_ids, escape_from)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "part_start": [token_offset],
                    "n_ids": [len(ids)],
                    "doc_ids": list_column(batch["doc_id"], [len(batch)]),
                    "doc_lengths": [lengths],
                    "block_ids": [block_ids],
                    "escape_from": [escape_from],
                    "words": [streams.words.tobytes()],
                    "word_offsets": [streams.word_offsets],
                    "escapes": [streams.escapes.tobytes()],
                    "escape_offsets": [streams.escape_offsets],
                }
            )
            token_offset += len(ids)

    texts_df = documents.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    partitioned_df = sorted_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    )
    large_row_writer(map_partitions(partitioned_df, encode_frames, _FRAME_SCHEMA)).save(
        path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            ids = simple8b.decode(
                _to_encoded_streams(frame), frame["escape_from"]
            ).astype(TOKEN_ID_DTYPE, copy=False)
            doc_offsets = lengths_to_offsets(frame["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(frame["doc_ids"], pa.int64()),
                    "start": frame["start"] + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": binary_column(ids, doc_offsets),
                }
            )

    return map_partitions(
        _read_frames(spark, path),
        decode_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at offsets ``[start, end)`` as (``start``, ``ids``) chunks, decoding only overlapping blocks."""

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in _iter_frames(batches):
            local_start = max(start - frame["start"], 0)
            local_end = min(end - frame["start"], frame["n_ids"])
            first_block, offset_in_block = divmod(local_start, frame["block_ids"])
            ids = simple8b.decode(
                _to_encoded_streams(frame),
                frame["escape_from"],
                first_block,
                -(-local_end // frame["block_ids"]),
            )
            range_ids = ids[
                offset_in_block : offset_in_block + local_end - local_start
            ].astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {"start": [frame["start"] + local_start], "ids": [range_ids.tobytes()]}
            )

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(end)
    )
    return map_partitions(
        _read_frames(spark, path).filter(overlaps_range),
        decode_range,
        "start long, ids binary",
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Read the frames and add each one's global ``start`` offset. There is one ``part`` per write task."""
    frames_df = spark.read.schema(_FRAME_SCHEMA).parquet(path)
    totals_df = frames_df.groupBy("part").agg(F.sum("n_ids").alias("size"))
    offsets_df = totals_df.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("base"),
    )
    return frames_df.join(F.broadcast(offsets_df), "part").withColumn(
        "start", F.col("base") + F.col("part_start")
    )


def _iter_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_encoded_streams(frame: dict) -> simple8b.EncodedStreams:
    words, escapes = (
        np.frombuffer(frame[stream], simple8b.WORD_DTYPE)
        for stream in ("words", "escapes")
    )
    return simple8b.EncodedStreams(
        words,
        np.array(frame["word_offsets"]),
        escapes,
        np.array(frame["escape_offsets"]),
    )
