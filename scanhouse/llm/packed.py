"""Aggregate and join hundreds of millions of small integer rows in packed batches.

One Spark row per n-gram would cost about forty bytes in each shuffle. Instead, each Spark row is a *part*: a
``part`` id and a ``data`` payload of integer columns with up to a few million values. A table is a set of parts,
its shards, with rows hash-partitioned on the full key. Each part pre-aggregates its rows before the shuffle
(a map-side combine), so even the hottest key is sent only once per part, at three or four bytes per row.

Within a part, rows are partitioned into chunks that fit in the CPU cache, then sorted and matched per chunk.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.arrays import lengths_to_offsets, ranges, splitmix64
from scanhouse.llm.tasks import map_partitions

Columns = list[np.ndarray]

PART_SCHEMA = "part long, data binary"
MESSAGE_SCHEMA = "part long, sender long, data binary"

# At this fan-out, a million-row part still sends a few hundred rows per message.
FAN_OUT = 4096

# Maximum bit width of a key column. Only the first key column may exceed it.
KEY_BITS = 36

_INT64_DTYPE = np.dtype("<i8")
_CHUNK_ROWS = 1 << 14


def pack(columns: Sequence[np.ndarray], ascending: bool = False) -> bytes:
    """Compress non-negative integer columns by byte plane. If ``ascending``, delta-encode the sorted first column."""
    columns = [np.ascontiguousarray(column, _INT64_DTYPE) for column in columns]
    if ascending:
        columns[0] = np.diff(columns[0], prepend=0)
    widths = [(_max_bit_length(column) + 7) // 8 for column in columns]
    header = np.array(
        [len(columns), ascending, *map(len, columns), *widths], _INT64_DTYPE
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    planes = (
        column.view(np.uint8)[byte::8]
        for column, width in zip(columns, widths)
        for byte in range(width)
    )
    blocks = [
        stream.compress(plane.copy()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in (header, *planes)
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(data: pa.BinaryScalar) -> Columns:
    """Decode columns written by :func:`pack`, downcasting to int32 where the values fit."""
    buffer = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(data.as_buffer()),
        np.uint8,
    )
    n_columns, ascending = buffer[:16].view(_INT64_DTYPE).tolist()
    columns, offset = [], 16 * (n_columns + 1)
    for length, width in (
        buffer[16:offset].view(_INT64_DTYPE).reshape(2, n_columns).T.tolist()
    ):
        column = np.zeros(length, _INT64_DTYPE)
        for byte in range(width):
            column.view(np.uint8)[byte::8], offset = (
                buffer[offset : offset + length],
                offset + length,
            )
        if ascending and not columns:
            np.cumsum(column, out=column)
        columns.append(
            column.astype(np.int32) if column.max(initial=0) < 1 << 31 else column
        )
    return columns


def unpack_all(parts: pa.Table) -> Columns:
    """Unpack several parts and concatenate them column by column."""
    return _concat_chunks(map(unpack, parts["data"]))


def sum_by_key(keys: Columns, values: Columns) -> Columns:
    """Return the distinct ``keys`` in ascending order, followed by the per-key sums of ``values``."""
    return _concat_chunks(
        _sum_chunk(chunk, len(keys))
        for chunk in _Pieces.by_range(keys[0]).split(keys + values)
    )


def lookup_values(keys: Columns, values: Columns, probe_keys: Columns) -> Columns:
    """Look up ``probe_keys`` in the sorted, distinct ``keys`` and return their ``values``, or 0 for missing keys."""
    partitioner = _Pieces.by_range(probe_keys[0])
    results = []
    for chunk in partitioner.split(probe_keys):
        key_range = slice(
            np.searchsorted(keys[0], chunk[0].min()),
            np.searchsorted(keys[0], chunk[0].max(), "right"),
        )
        ranks = _dense_ranks(
            [
                np.concatenate([stored[key_range], probe])
                for stored, probe in zip(keys, chunk)
            ]
        )
        values_by_rank = np.zeros((len(values), len(ranks)), np.result_type(*values))
        for target, column in zip(values_by_rank, values):
            target[ranks[: -len(chunk[0])]] = column[key_range]
        results.append([column[ranks[-len(chunk[0]) :]] for column in values_by_rank])
    return partitioner.restore(results)


@dataclass(frozen=True)
class Shards:
    """Hash-partitions rows across ``count`` shards, with each part sending at most roughly ``fan_out`` messages.

    In an all-to-all shuffle, the message count would grow quadratically with the data and messages would shrink
    to single rows. With more than ``fan_out`` shards, each message therefore goes to one of the relays for a range
    of shards. A relay receives about as many rows as a shard, aggregates them, and repartitions them within its
    range of ``reach`` shards.

    When lookups far outnumber a table's rows, ``copies`` replicas of each shard and relay share the load.
    """

    count: int
    fan_out: int = FAN_OUT
    copies: int = 1
    reach: int | None = None

    def messages(
        self, sender: int, keys: Columns, values: Sequence[np.ndarray] = ()
    ) -> pa.Table:
        """Sum ``values`` by ``keys`` and build one message for each shard or relay that receives rows."""
        first_span, partitioner = self._deal(keys)
        data = [
            pack(_sum_chunk(chunk, len(keys)), ascending=True)
            for chunk in partitioner.split([*keys, *values])
        ]
        n_salts = self._span * self.copies if self._span > 1 else 1
        receivers = (first_span + partitioner.numbers) * n_salts + int(
            splitmix64(np.array([sender], np.uint64))[0]
        ) % n_salts
        return pa.table(
            {"part": receivers, "sender": np.full(len(data), sender), "data": data}
        )

    def deliver(self, messages: DataFrame, n_values: int) -> DataFrame:
        """Route :meth:`messages` with ``n_values`` values per key through all relays until they address the shards."""
        return (
            messages
            if self._span == 1
            else self._onward.deliver(self._relayed(messages, n_values), n_values)
        )

    def send(
        self,
        parts: DataFrame,
        extract_rows: Callable[[Columns], tuple[Columns, Columns]],
        n_values: int,
    ) -> DataFrame:
        """Extract keys and ``n_values`` value columns from each part and return the messages routed to the shards."""
        return self.deliver(self._posted(parts, extract_rows), n_values)

    def ask(
        self,
        parts: DataFrame,
        extract_keys: Callable[[Columns], Columns],
        table: DataFrame,
        n_values: int,
    ) -> DataFrame:
        """Look up each part's keys in ``table`` and return responses addressed to the parts, for :meth:`replies`.

        Responses hold ``n_values`` values per key, all 0 for a missing key.
        """
        return self._answers(
            self._posted(parts, lambda part: (extract_keys(part), [])), table, n_values
        )

    def replies(self, keys: Columns, messages: pa.Table) -> Columns:
        """Decode a part's lookup responses and align the values with the ``keys`` it requested."""
        _, partitioner = self._deal(keys)
        ranks = map(_dense_ranks, partitioner.split(keys))
        responses = map(unpack, messages.sort_by("sender")["data"])
        return partitioner.restore(
            [column[indices] for column in response]
            for indices, response in zip(ranks, responses, strict=True)
        )

    @property
    def _span(self) -> int:
        """The number of shards covered by one message, chosen so that every hop has a similar fan-out."""
        n_shards = self.reach or self.count
        hops = max(math.ceil(math.log(n_shards, self.fan_out)), 1)
        return math.ceil(n_shards ** (1 - 1 / hops))

    @property
    def _onward(self) -> "Shards":
        return replace(self, reach=self._span)

    def _posted(
        self,
        parts: DataFrame,
        extract_rows: Callable[[Columns], tuple[Columns, Columns]],
    ) -> DataFrame:
        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_id, data in zip(batch["part"].to_pylist(), batch["data"]):
                    yield from self.messages(
                        part_id, *extract_rows(unpack(data))
                    ).to_batches()

        return map_partitions(
            parts.select("part", "data"), build_messages, MESSAGE_SCHEMA
        )

    def _relayed(self, messages: DataFrame, n_values: int) -> DataFrame:
        def forward_messages(received: pa.Table) -> pa.Table:
            n_keys = len(columns := unpack_all(received)) - n_values
            return self._onward.messages(
                received["part"][0].as_py(), columns[:n_keys], columns[n_keys:]
            )

        return messages.groupBy("part").applyInArrow(forward_messages, MESSAGE_SCHEMA)

    def _answers(
        self, requests: DataFrame, table: DataFrame, n_values: int
    ) -> DataFrame:
        """Serve lookup requests. Shards respond from their own rows, and relays from the next hop's responses."""

        def respond_from_shard(shard: pa.Table, received: pa.Table) -> pa.Table:
            def lookup(probe_keys: Columns) -> Columns:
                stored = unpack_all(shard)
                keys = stored[: len(probe_keys)]
                values = stored[len(probe_keys) :][:n_values]
                return (
                    lookup_values(keys, values, probe_keys)
                    if stored
                    else [np.zeros_like(probe_keys[0])] * n_values
                )

            return _build_lookup_responses(received, lookup)

        def respond_from_relay(responses: pa.Table, received: pa.Table) -> pa.Table:
            return _build_lookup_responses(
                received, lambda probe_keys: self._onward.replies(probe_keys, responses)
            )

        if self._span > 1:
            responses = self._onward._answers(
                self._relayed(requests, 0), table, n_values
            )
            return (
                responses.groupBy("part")
                .cogroup(requests.groupBy("part"))
                .applyInArrow(respond_from_relay, MESSAGE_SCHEMA)
            )
        table = table.select("part", "data")
        group_keys = ["part"]
        if self.copies > 1:
            table = table.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1)))
            )
            requests = requests.withColumn(
                "copy", F.pmod(F.hash("sender"), F.lit(self.copies))
            )
            group_keys.append("copy")
        return (
            table.groupBy(*group_keys)
            .cogroup(requests.groupBy(*group_keys))
            .applyInArrow(respond_from_shard, MESSAGE_SCHEMA)
        )

    def _deal(self, keys: Columns) -> tuple[int, "_Pieces"]:
        """Hash-partition keys by shard span. Returns the first span in range and a partitioner numbered from it."""

        def get_shard_ids(rows: slice) -> np.ndarray:
            hashes = keys[0][rows].astype(np.uint64)
            for column in keys[1:]:
                hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + column[rows].astype(
                    np.uint64
                )
            return (splitmix64(hashes) >> 32) * np.uint64(self.count) >> 32

        n_shards = self.reach or self.count
        span = self._span
        first_span = int(get_shard_ids(slice(1))[0]) // n_shards * n_shards // span
        return first_span, _Pieces(
            len(keys[0]),
            n_shards // span + 2,
            lambda rows: get_shard_ids(rows) // span - first_span,
        )


class _Pieces:
    """Stable partitioning of rows into up to ``count`` chunks. ``numbers`` holds the ids of the non-empty chunks."""

    def __init__(
        self, n_rows: int, count: int, partition_fn: Callable[[slice], np.ndarray]
    ):
        batch_size = max(_CHUNK_ROWS, count)
        batches = [
            slice(start, start + batch_size) for start in range(0, n_rows, batch_size)
        ]
        chunk_ids = np.concatenate(
            [partition_fn(batch).astype(np.min_scalar_type(count)) for batch in batches]
        )
        sizes = np.bincount(chunk_ids, minlength=count)
        self.numbers = np.flatnonzero(sizes)
        self._places = np.empty(n_rows, np.intp)
        write_offsets = lengths_to_offsets(sizes)[:-1]
        self._starts = write_offsets[self.numbers]
        for batch in batches:
            batch_counts = np.bincount(chunk_ids[batch], minlength=count)
            self._places[batch][np.argsort(chunk_ids[batch], kind="stable")] = ranges(
                write_offsets, batch_counts
            )
            write_offsets += batch_counts

    @classmethod
    def by_range(cls, column: np.ndarray) -> "_Pieces":
        """Range-partition rows by ``column`` into ascending chunks of roughly equal size."""
        bounds = np.unique(np.sort(column[::61])[:: _CHUNK_ROWS // 61])
        return cls(
            len(column),
            len(bounds) + 1,
            lambda rows: np.searchsorted(bounds, column[rows], "right"),
        )

    def split(self, columns: Columns) -> Iterator[Sequence[np.ndarray]]:
        """Split ``columns`` into one set of columns per non-empty chunk."""
        partitioned = [np.empty_like(column) for column in columns]
        for target, column in zip(partitioned, columns):
            target[self._places] = column
        return zip(*(np.split(column, self._starts[1:]) for column in partitioned))

    def restore(self, chunks: Iterable[Sequence[np.ndarray]]) -> Columns:
        """Concatenate per-chunk values and restore the original row order."""
        return [column[self._places] for column in _concat_chunks(chunks)]


def _build_lookup_responses(
    requests: pa.Table, lookup_fn: Callable[[Columns], Columns]
) -> pa.Table:
    """Build one response per request, calling ``lookup_fn`` once for all the requested keys."""
    data = []
    request_keys = list(map(unpack, requests["data"]))
    if request_keys:
        offsets = lengths_to_offsets([len(keys[0]) for keys in request_keys])[1:-1]
        data = [
            pack(response)
            for response in zip(
                *(
                    np.split(column, offsets)
                    for column in lookup_fn(_concat_chunks(request_keys))
                )
            )
        ]
    return pa.table(
        {
            "part": requests["sender"],
            "sender": requests["part"],
            "data": pa.array(data, pa.binary()),
        }
    )


def _concat_chunks(chunks: Iterable[Sequence[np.ndarray]]) -> Columns:
    return [np.concatenate(column) for column in zip(*chunks)]


def _sum_chunk(chunk: Sequence[np.ndarray], n_keys: int) -> Columns:
    order, is_boundary = _sort_rows(chunk[:n_keys])
    group_ends = np.append(np.flatnonzero(is_boundary), len(is_boundary))
    sums = [
        np.diff(np.cumsum(column[order], dtype=np.int64)[group_ends], prepend=0)
        for column in chunk[n_keys:]
    ]
    key_indices = order[group_ends]
    return [*(column[key_indices] for column in chunk[:n_keys]), *sums]


def _dense_ranks(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the 0-based dense rank of each row."""
    order, is_boundary = _sort_rows(keys)
    ranks = np.zeros_like(order)
    ranks[order[1:]] = np.cumsum(is_boundary)
    return ranks


def _sort_rows(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the rows and a mask of the sorted rows that differ from the next.

    Sorting bit-packed integers, with the key columns in the high bits and the row index in the low bits, is several
    times faster than an indirect sort. If the next column would overflow, the preceding columns are replaced by
    their dense rank.
    """
    packed_keys = keys[0].astype(np.int64)
    index_bits = len(keys[0]).bit_length()
    prefix_order = None
    for column_index, column in enumerate(keys[1:], start=1):
        if (
            _max_bit_length(packed_keys)
            + (width := _max_bit_length(column))
            + index_bits
            > 63
        ):
            prefix_order, is_boundary = _sort_rows(keys[:column_index])
            packed_keys = lengths_to_offsets(is_boundary)
        packed_keys <<= width
        packed_keys |= column if prefix_order is None else column[prefix_order]
    if _max_bit_length(packed_keys) + index_bits > 63:
        packed_keys = packed_keys[order := np.argsort(packed_keys)]
    else:
        packed_keys <<= index_bits
        packed_keys |= (
            np.arange(len(packed_keys)) if prefix_order is None else prefix_order
        )
        packed_keys.sort()
        order = packed_keys & (1 << index_bits) - 1
        prefix_order = None
        packed_keys >>= index_bits
    return order if prefix_order is None else prefix_order[order], packed_keys[
        1:
    ] != packed_keys[:-1]


def _max_bit_length(column: np.ndarray) -> int:
    return int(column.max(initial=0)).bit_length()
