"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

Chunks of equal length are interchangeable, so bin packing is planned on the length histogram, whose size
depends on the capacity rather than the corpus. Each chunk's position is then derived from its rank by length.
The result is identical to packing all chunks on a single machine.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.arrays import binary_column, lengths_to_offsets, ranges
from scanhouse.llm.relational import unique_column_name, with_cumulative_offset
from scanhouse.llm.tasks import map_texts, ship_library
from scanhouse.llm.tokenizing import SharedTokenizer


class Placement(NamedTuple):
    """Assigns ``per_bin`` equal-length chunks to each of ``bins`` consecutive bins, starting at ``offset``."""

    length: int
    first_bin: int
    bins: int
    per_bin: int
    offset: int


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields one chunk containing only the EOS token.
    Duplicate rows and rows with a null ``doc_id`` are kept. Other columns are ignored.
    """
    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_lengths = tokenizer.encoder().encode(batch["text"], eos_id)
        num_chunks = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), num_chunks)
        chunk_idx = ranges(np.zeros_like(num_chunks), num_chunks)
        chunk_lengths = np.minimum(
            doc_lengths[doc_idx] - chunk_idx * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": chunk_lengths,
                "ids": binary_column(ids, lengths_to_offsets(chunk_lengths)),
            }
        )

    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return map_texts(
        texts_df,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    chunks: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0 and filled contiguously from offset 0 using :func:`plan_bins`. Equal-length
    chunks are ordered by a hash of the ``order_by`` columns, so the result is deterministic. All rows and
    columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Empty
    input yields no sequences. Raises ``ValueError`` if any ``length`` is null or outside ``[1, capacity]``.
    """
    spark = chunks.sparkSession
    rank_col = unique_column_name(chunks, "_rank")
    pos_col = unique_column_name(chunks, "_place")
    ranked_df = with_cumulative_offset(
        chunks, ["length", F.xxhash64(*order_by), *order_by], F.lit(1), rank_col
    )
    counts = dict(
        ranked_df.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    plan = np.array(sorted(plan_bins(counts, capacity)), np.int64).reshape(
        -1, len(Placement._fields)
    )
    lengths, first_bins, num_bins, per_bin, offsets = plan.T
    first_ranks = lengths_to_offsets(num_bins * per_bin)

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        plan_idx = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        bin_idx, slot = np.divmod(
            ranks.to_numpy() - first_ranks[plan_idx], per_bin[plan_idx]
        )
        positions = [
            first_bins[plan_idx] + bin_idx,
            offsets[plan_idx] + slot * lengths[plan_idx],
        ]
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    ship_library(spark)
    packed_df = ranked_df.withColumn(
        pos_col,
        F.arrow_udf(lookup_positions, "sequence_id long, offset long")(rank_col),
    )
    return packed_df.withColumns(
        {name: F.col(pos_col)[name] for name in ("sequence_id", "offset")}
    ).drop(rank_col, pos_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences: ``sequence_id``, ``ids``, and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("members")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )


def plan_bins(length_counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan a greedy bin packing of ``length_counts[length]`` chunks of each length.

    Chunks longer than a third of the capacity are considered large; at most two fit in a bin. The longest
    remaining one is repeatedly paired with the longest other large chunk that fits. Smaller chunks are then
    placed using best-fit decreasing, opening new bins as needed.
    """
    bins = _RunLengthBins(capacity)
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if 3 * length > capacity
    }
    large_lengths = sorted(large_counts)
    while large_lengths:
        longest = large_lengths[-1]
        fit_end = bisect_right(
            large_lengths,
            capacity - longest,
            hi=len(large_lengths) - (large_counts[longest] == 1),
        )
        pair = [longest, *large_lengths[max(fit_end - 1, 0) : fit_end]]
        num_bins = min(large_counts[length] // pair.count(length) for length in pair)
        bins.open(pair, num_bins)
        for length in set(pair):
            large_counts[length] -= num_bins * pair.count(length)
            if not large_counts[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(length_counts.keys() - large_counts.keys(), reverse=True):
        bins.best_fit(length, length_counts[length])
    return bins.placements


class _RunLengthBins:
    """Bins run-length encoded by free space, so planning cost is independent of the number of bins."""

    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._opened = 0
        self._runs: list[tuple[int, int, int]] = []

    def open(self, lengths: list[int], num_bins: int) -> None:
        """Open ``num_bins`` new bins, each holding one chunk per entry in ``lengths``."""
        offset = 0
        for length in lengths:
            self.placements.append(Placement(length, self._opened, num_bins, 1, offset))
            offset += length
        self._keep(self._capacity - offset, self._opened, num_bins)
        self._opened += num_bins

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` equal-length chunks. The best-fit bin remains the best fit until it has no room for more."""
        while count:
            run_idx = bisect_left(self._runs, (length,))
            if run_idx == len(self._runs):
                self.open([], -(-count // (self._capacity // length)))
            free_space, first_bin, num_bins = self._runs.pop(run_idx)
            per_bin = min(free_space // length, count)
            num_filled = min(num_bins, count // per_bin)
            self.placements.append(
                Placement(
                    length, first_bin, num_filled, per_bin, self._capacity - free_space
                )
            )
            self._keep(free_space - per_bin * length, first_bin, num_filled)
            self._keep(free_space, first_bin + num_filled, num_bins - num_filled)
            count -= num_filled * per_bin

    def _keep(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space and num_bins:
            insort(self._runs, (free_space, first_bin, num_bins))
