"""Exact k-NN search over binary codes using incremental multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into m segments, each with its own hash table. A code within distance m·(r + 1) - 1 of a
query differs from it by at most r bits in some segment. Each iteration therefore increases the radius by one,
probes the buckets at exactly that radius, and verifies the candidates against the full codes. A query is complete
once its kth distance is within this bound; only incomplete queries continue to the next iteration.

The hash tables are partitioned into cells by key prefix. A query is routed only to cells whose prefix is
within the search radius of its own, and the remaining bits are enumerated within each cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse.llm import neighbours
from scanhouse.llm.arrays import (
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    ranges,
)
from scanhouse.llm.tasks import map_partitions, ship_library
from scanhouse.runtime import eager_checkpoint, materialize
from scanhouse.sources.frames import create_empty_df, union_all

_SEGMENT_BITS_RANGE = (4, 32)
_PAIR_BATCH_SIZE = 1 << 19


def sign_codes(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a binary ``code`` for each valid ``embedding``, with a bit set per positive component."""

    def pack_sign_bits(embeddings: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(embeddings).to_numpy()
        offsets = lengths_to_offsets(-(-lengths // 8))
        bits = np.zeros(offsets[-1] * 8, bool)
        bits[ranges(offsets[:-1] * 8, lengths)] = embeddings.flatten().to_numpy() > 0
        return binary_column(np.packbits(bits), offsets)

    ship_library(vectors.sparkSession)
    return neighbours.filter_valid_vectors(vectors).select(
        "vec_id", F.arrow_udf(pack_sign_bits, "binary")("embedding").alias("code")
    )


def search_codes(
    codes: DataFrame, queries: DataFrame, k: int, *, cell_rows: int = 4096
) -> DataFrame:
    """Find the exact ``k`` nearest ``codes`` to each of the ``queries`` by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``distance``. A query never matches its own id, and returns all candidates if there are
    fewer than ``k``. Ties are broken by the smaller id. Rows with a null id are dropped, as are codes that are null,
    empty or not of the most common length. Rows are deduplicated by id, keeping the smallest code. Empty input
    produces an empty result.
    """
    codes = materialize(codes.select("vec_id", "code"), "codes")
    code_length = neighbours.most_common_length(codes, F.length("code")) or 1
    corpus, pending = (
        neighbours.deduplicate_by_id(df.filter(F.length("code") == code_length), "code")
        for df in (codes, queries)
    )
    # Only the k + 1 smallest ids per code can appear in a result. Each task drops the rest before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    corpus = materialize(
        corpus.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy"),
        "codes",
    )
    tables = _Tables.suited_to(corpus.count(), 8 * code_length, cell_rows)
    index = materialize(tables.route(corpus, 0), "code-index")

    empty_hits = {
        "ids": F.array().cast("array<long>"),
        "costs": F.array().cast("array<double>"),
    }
    pending = eager_checkpoint(pending.withColumns(empty_hits))
    radius = 0
    completed = [
        create_empty_df(codes.sparkSession, StructType.fromDDL(neighbours.HITS_SCHEMA))
    ]
    kth_distance = F.coalesce(F.get("costs", k - 1), F.lit(tables.bits))
    while not pending.isEmpty():
        probes = tables.route(
            pending.select("id", "code", kth_distance.alias("kth")), radius
        )
        new_hits = neighbours.CellTiler(index, probes, 2 * cell_rows).search(
            index, probes, partial(tables.probe, k=k)
        )
        hits = neighbours.merge_hits(
            new_hits.unionByName(_as_hits(pending)), k
        ).withColumnRenamed("query_id", "id")
        merged = pending.select("id", "code").join(hits.hint("merge"), "id", "left")
        merged = eager_checkpoint(
            merged.withColumns(
                {name: F.coalesce(name, empty) for name, empty in empty_hits.items()}
            )
        )
        is_complete = kth_distance < tables.segments * (radius + 1)
        completed.append(_as_hits(merged.filter(is_complete)))
        pending = merged.filter(~is_complete)
        radius = radius + 1
    return (
        neighbours.explode_ranked_hits(union_all(completed))
        .withColumn("distance", F.col("cost").cast("int"))
        .drop("cost")
    )


def _as_hits(queries: DataFrame) -> DataFrame:
    return queries.select(F.col("id").alias("query_id"), "ids", "costs")


@dataclass(frozen=True)
class _Tables:
    """Hash table layout: codes of length ``bits`` are split into ``segments``, each partitioned by ``leading_bits``."""

    bits: int
    segments: int
    leading_bits: int

    @classmethod
    def suited_to(cls, count: int, bits: int, cell_rows: int) -> "_Tables":
        """Choose a layout with about one code per bucket and ``cell_rows`` rows per cell."""
        segments = math.ceil(bits / np.clip(count.bit_length(), *_SEGMENT_BITS_RANGE))
        return cls(
            bits, segments, min((count // cell_rows).bit_length(), bits // segments)
        )

    def trailing_bits(self, segment: int) -> int:
        return len(range(segment, self.bits, self.segments)) - self.leading_bits

    def route(self, df: DataFrame, radius: int) -> DataFrame:
        """Replicate each row to every ``cell`` within ``radius``, adding its ``bucket`` and remaining bit ``flips``."""

        def replicate_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(1 << self.leading_bits)) <= radius
            )
            flips = radius - np.bitwise_count(masks).astype(np.int64)
            chunk_size = max(_PAIR_BATCH_SIZE // len(masks), 1)
            for chunk in (
                batch[start : start + chunk_size]
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                bits, row_indices = np.unpackbits(
                    _code_matrix(chunk), axis=1
                ), np.repeat(np.arange(len(chunk)), len(masks))
                for segment in range(self.segments):
                    segment_bits = bits[:, segment :: self.segments]
                    prefix, bucket = np.divmod(
                        segment_bits @ (1 << np.arange(segment_bits.shape[1])),
                        1 << self.trailing_bits(segment),
                    )
                    cells = (prefix[:, None] ^ masks).ravel() * self.segments + segment
                    routing_columns = {
                        "cell": cells,
                        "bucket": bucket[row_indices],
                        "flips": np.tile(flips, len(chunk)),
                    }
                    yield pa.record_batch(
                        {
                            name: chunk[name].take(row_indices)
                            for name in chunk.column_names
                        }
                        | routing_columns
                    )

        input_schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
        return map_partitions(
            df, replicate_rows, f"{input_schema}, cell long, bucket long, flips long"
        )

    def probe(
        self, index: pa.Table, probes: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Search a cell's buckets exactly ``flips`` bits from each probe's bucket, and verify the candidates."""
        index, num_buckets = index.sort_by("bucket"), 1 << self.trailing_bits(
            index["cell"][0].as_py() % self.segments
        )
        counts = np.bincount(index["bucket"], minlength=num_buckets)
        offsets = lengths_to_offsets(counts)
        ids = index["id"].to_numpy()
        codes = _code_matrix(index)
        query_codes = _code_matrix(probes)
        query_ids, query_buckets, flips, kth_distances = (
            probes[name].to_numpy() for name in ("id", "bucket", "flips", "kth")
        )
        chunk_size = max(_PAIR_BATCH_SIZE // max(len(index), num_buckets), 1)
        for num_flips in np.unique(flips):
            masks = np.flatnonzero(
                np.bitwise_count(np.arange(num_buckets)) == num_flips
            )
            probe_indices = np.flatnonzero(flips == num_flips)
            for chunk in np.split(
                probe_indices, range(chunk_size, len(probe_indices), chunk_size)
            ):
                buckets = (query_buckets[chunk, None] ^ masks).ravel()
                query_indices = np.repeat(np.repeat(chunk, len(masks)), counts[buckets])
                candidate_indices = ranges(offsets[buckets], counts[buckets])
                distances = np.bitwise_count(
                    query_codes[query_indices] ^ codes[candidate_indices]
                ).sum(axis=1)
                is_hit = (distances <= kth_distances[query_indices]) & (
                    query_ids[query_indices] != ids[candidate_indices]
                )
                yield neighbours.top_k_hits(
                    query_ids[query_indices[is_hit]],
                    ids[candidate_indices[is_hit]],
                    distances[is_hit],
                    k,
                )


def _code_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(rows["code"])[0].reshape(len(rows), -1)
