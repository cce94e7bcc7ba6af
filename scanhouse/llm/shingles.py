"""Word shingle sets, MinHash signatures, and exact Jaccard comparison of a bounded number of sets."""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scanhouse.llm.arrays import lengths_to_offsets, ranges, segment_sums, splitmix64
from scanhouse.llm.words import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """Sets of 64-bit shingle hashes, stored as a flat array with per-set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit fingerprints per set, for detecting identical sets."""
        return tuple(
            segment_sums(hashes, self.sizes).view(np.int64)
            for hashes in (self.hashes, splitmix64(self.hashes))
        )

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Compute each set's MinHash signature, with one byte for each of ``num_hashes`` hash functions."""
        hashes32 = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        non_empty = self.sizes > 0
        factors = splitmix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        starts = lengths_to_offsets(self.sizes)[:-1][non_empty]
        minhashes = np.zeros((len(self.sizes), num_hashes), np.uint64)
        minhashes[non_empty] = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors]
        )
        return splitmix64(minhashes).astype(np.uint8)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct ``width``-word shingles. Shorter texts yield one, or none if they have no words."""
    words = split_words(texts)
    word_hashes = words.hashes[words.tokens]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = ranges(lengths_to_offsets(words.lengths)[:-1], counts)
    text_lengths = np.repeat(words.lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = hashes * _HASH_MULTIPLIER + word_hashes.take(
            starts + i, mode="clip"
        ) * (text_lengths > i)
    hashes = splitmix64(hashes)
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return ShingleSets(
        hashes[is_first[:-1]], segment_sums(is_first[:-1], counts, np.int64)
    )


def similar_components(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Label each set with the index of a representative of its connected component.

    Two sets are connected if their exact Jaccard similarity is at least ``threshold``. The traversal compares
    only against unvisited sets, so a cluster of near-duplicates costs one comparison per set. Sets with too
    many unshared shingles, such as texts that have only a passage in common, are pruned without comparison.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    sizes = sets.sizes
    _, shingle_ids, doc_freqs = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    num_shared = segment_sums(is_shared, sizes, np.int64)
    offsets = lengths_to_offsets(num_shared)
    in_source = np.zeros(len(doc_freqs), bool)
    labels = np.arange(len(sizes))
    unvisited = np.flatnonzero(
        (num_shared * denominator >= sizes * numerator) & (sizes > 0)
    )
    stack = []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        source = stack.pop()
        max_overlap = np.minimum(num_shared[unvisited], num_shared[source])
        positions = np.flatnonzero(
            max_overlap * denominator
            >= (sizes[unvisited] + sizes[source] - max_overlap) * numerator
        )
        candidates = unvisited[positions]
        source_shingles = shingle_ids[offsets[source] : offsets[source + 1]]
        in_source[source_shingles] = True
        overlap = segment_sums(
            in_source[shingle_ids[ranges(offsets[candidates], num_shared[candidates])]],
            num_shared[candidates],
            np.int64,
        )
        in_source[source_shingles] = False
        is_similar = (
            overlap * denominator
            >= (sizes[candidates] + sizes[source] - overlap) * numerator
        )
        labels[candidates[is_similar]] = labels[source]
        stack.extend(candidates[is_similar])
        unvisited = np.delete(unvisited, positions[is_similar])
    return labels
