"""Candidate edges between similar sets, generated with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree uses its own eight bytes of the MinHash signature as a path. Sorting by path makes every subtree
contiguous, so a tree is just a sort order in which each set is adjacent to the sets sharing its longest
prefix. A set's prefix is extended only until its region (the sets sharing that prefix) is small enough: sparse
regions use short prefixes for high recall, and dense regions use long prefixes to avoid generating all pairs.
A set whose path diverges from a dense region is still compared with it through adjacent entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse.llm.arrays import binary_column, flatten_bytes, matrix_column
from scanhouse.llm.components import spanning_edges
from scanhouse.llm.shingles import ShingleSets
from scanhouse.llm.tasks import map_partitions
from scanhouse.runtime import materialize

_FULL_DEPTH = 8
_SORT_COLUMNS = ("tree", "path", "size", "node")
_ENTRY_SCHEMA = "tree int, path long, size long, node long, sketch binary"
_SKETCH_DEVIATIONS = 5


@dataclass(frozen=True)
class LSHForest:
    """A forest of ``trees`` trees whose regions start at ``min_depth`` and split while larger than ``region_size``.

    With the defaults, the false negative rate for pairs of similarity 0.8 in sparse regions is below 1 in 100,000.
    """

    trees: int = 32
    min_depth: int = 4
    region_size: int = 16

    def describe(self, sets: ShingleSets) -> dict[str, pa.Array]:
        """Compute each set's ``paths`` and a ``sketch`` holding the lowest bit of every path byte."""
        signatures = sets.signatures(self.trees * _FULL_DEPTH)
        sketches = binary_column(
            np.packbits(signatures & 1), np.arange(len(signatures) + 1) * self.trees
        )
        return {
            "paths": matrix_column(signatures.view(">i8").astype(np.int64)),
            "sketch": sketches,
        }

    def candidates(self, sets: DataFrame, threshold: float) -> DataFrame:
        """Return candidate edges (``a``, ``b``) between ``sets`` (``node``, ``size``, ``paths``, ``sketch``).

        Entries are range-partitioned and sorted, so even a dense region can span partitions. Each task streams its
        partition and also emits its first and last entries, which are then matched across partition boundaries.
        """
        entries = sets.select(
            F.posexplode("paths").alias("tree", "path"), "size", "node", "sketch"
        )
        sorted_entries = entries.repartitionByRange(
            *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head = tail = None
            for batch in batches:
                batch = batch if tail is None else pa.concat_batches([tail, batch])
                head = (
                    batch[: self.region_size]
                    if head is None or len(head) < self.region_size
                    else head
                )
                tail = batch[-self.region_size :]
                edges = self._neighbours(batch, threshold)
                yield pa.record_batch(
                    edges | {"end": pa.nulls(len(edges["a"]), pa.struct(batch.schema))}
                )
            if head is not None:
                boundary_entries = pa.concat_batches([head, tail]).to_struct_array()
                yield pa.record_batch(
                    dict.fromkeys("ab", pa.nulls(len(boundary_entries), pa.int64()))
                    | {"end": boundary_entries}
                )

        def match_boundaries(boundary_entries: pa.Table) -> pa.Table:
            distinct = boundary_entries.group_by(
                boundary_entries.column_names, use_threads=False
            ).aggregate([])
            return pa.table(
                self._neighbours(
                    distinct.sort_by([(name, "ascending") for name in _SORT_COLUMNS]),
                    threshold,
                )
            )

        scan_results = materialize(
            map_partitions(
                sorted_entries,
                scan_partition,
                f"a long, b long, end struct<{_ENTRY_SCHEMA}>",
            ),
            "forest",
        )
        boundary_entries = scan_results.filter(F.isnull("a")).select("end.*")
        boundary_edges = boundary_entries.groupBy("tree").applyInArrow(
            match_boundaries, "a long, b long"
        )
        return (
            scan_results.filter(F.isnotnull("a"))
            .select("a", "b")
            .unionByName(boundary_edges)
        )

    def _neighbours(
        self, entries: pa.RecordBatch | pa.Table, threshold: float
    ) -> dict[str, np.ndarray]:
        """Find candidate edges within a sorted range of forest entries.

        In a small region, every pair that passes the size and sketch filters is connected. A region that is still
        oversized at full depth is chained in order of set size, so that all of it is compared exactly later.
        Adjacent entries in different regions represent those regions, and are connected if they pass the sketch filter.
        """
        trees, paths, sizes, nodes = (
            entries[name].to_numpy() for name in _SORT_COLUMNS
        )
        sketches = flatten_bytes(entries["sketch"])[0].reshape(len(entries), -1)
        depths = self._depths(trees, paths)
        src_nodes = []
        dst_nodes = []
        left = np.arange(len(entries))
        for offset in range(1, self.region_size):
            left = left[left + offset < len(entries)]
            prefix_lengths = _common_prefix_length(trees, paths, left, left + offset)
            in_region = prefix_lengths >= np.minimum(depths[left], _FULL_DEPTH)
            is_candidate = (
                prefix_lengths >= self.min_depth if offset == 1 else in_region
            )
            left = left[is_candidate]
            in_region = in_region[is_candidate]
            right = left + offset
            sizes_match = np.minimum(
                sizes[left], sizes[right]
            ) + 1 > threshold * np.maximum(sizes[left], sizes[right])
            hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1
            )
            sketches_match = hamming_distances <= self._most_differences(threshold)
            is_edge = np.where(
                in_region,
                sizes_match & (sketches_match | (depths[left] > _FULL_DEPTH)),
                sketches_match,
            )
            src_nodes.append(nodes[left[is_edge]])
            dst_nodes.append(nodes[right[is_edge]])
        return spanning_edges(np.concatenate(src_nodes), np.concatenate(dst_nodes))

    def _depths(self, trees: np.ndarray, paths: np.ndarray) -> np.ndarray:
        """Return the depth at which each entry's region fits ``region_size``, or full depth + 1 if it never does."""
        window_starts = np.arange(max(len(paths) - self.region_size, 0))
        oversized_depths = _common_prefix_length(
            trees, paths, window_starts, window_starts + self.region_size
        )
        depths = np.full(len(paths), self.min_depth)
        for offset in range(self.region_size + 1):
            depths_view = depths[offset : offset + len(window_starts)]
            np.maximum(depths_view, oversized_depths + 1, out=depths_view)
        return depths

    def _most_differences(self, threshold: float) -> float:
        """Return the largest plausible Hamming distance between the sketches of sets with similarity ``threshold``."""
        bits = self.trees * _FULL_DEPTH
        mismatch_prob = (1 - threshold) / 2
        return (
            bits * mismatch_prob
            + _SKETCH_DEVIATIONS * (bits * mismatch_prob * (1 - mismatch_prob)) ** 0.5
        )


def _common_prefix_length(
    trees: np.ndarray, paths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of entries, or -1 if they are in different trees."""
    byte_limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    suffix_lengths = np.searchsorted(
        byte_limits, (paths[left] ^ paths[right]).view(np.uint64), "right"
    )
    return np.where(trees[left] == trees[right], _FULL_DEPTH - suffix_lengths, -1)
