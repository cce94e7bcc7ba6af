"""Simple-8b encoding (Anh and Moffat, 2010): pack as many equal-width integers as fit into each 64-bit word.

A word's top 4 bits are its selector, which determines the bit width and count of the values in the other 60.
The first value occupies the lowest bits. Values are encoded in word-aligned blocks, so any block can be
decoded independently given its offset.

A single large ID would increase the bit width of its neighbours, so IDs at or above a threshold are *escaped*.
The main stream stores 0 for these (and ``id + 1`` for all others), and an escape stream stores ``id - threshold``.
"""

from typing import NamedTuple

import numpy as np

from scanhouse.llm.arrays import lengths_to_offsets, segment_sums

WORD_DTYPE = np.dtype("<u8")

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.uint8
)
SELECTOR_BIT_WIDTHS = np.array(
    [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8
)

_PAYLOAD_BITS = np.uint64(60)


class EncodedStreams(NamedTuple):
    """The main and escape streams. Each offsets array holds every block's start word, then the stream length."""

    words: np.ndarray
    word_offsets: np.ndarray
    escapes: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray, block_size: int, escape_from: int) -> EncodedStreams:
    """Encode uint32 IDs in blocks of ``block_size``; the last block may be shorter."""
    block_lengths = np.diff(np.append(np.arange(0, len(ids), block_size), len(ids)))
    is_escaped = ids >= escape_from
    main = pack(np.where(is_escaped, 0, ids + 1), block_lengths)
    return EncodedStreams(
        *main,
        *pack(
            ids[is_escaped] - escape_from,
            segment_sums(is_escaped, block_lengths, np.int64),
        ),
    )


def decode(
    streams: EncodedStreams, escape_from: int, first_block: int = 0, end_block: int = -1
) -> np.ndarray:
    """Decode the IDs in blocks ``[first_block, end_block)``. Decodes all blocks by default."""
    codes = unpack(
        streams.words[
            streams.word_offsets[first_block] : streams.word_offsets[end_block]
        ]
    )
    residuals = unpack(
        streams.escapes[
            streams.escape_offsets[first_block] : streams.escape_offsets[end_block]
        ]
    )
    ids = codes - 1
    ids[codes == 0] = residuals + escape_from
    return ids


def pack(
    values: np.ndarray, block_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily pack uint32 values into words. Returns the words and each block's word offset."""
    block_offsets = lengths_to_offsets(block_lengths)
    selectors = _densest_selectors(values, block_offsets)
    starts = _word_starts(SELECTOR_COUNTS[selectors], block_offsets)
    word_selectors = selectors[starts]
    words = word_selectors.astype(WORD_DTYPE) << _PAYLOAD_BITS
    for selector, word_idx in _group_by_selector(word_selectors):
        positions = starts[word_idx]
        payload = np.zeros(len(word_idx), WORD_DTYPE)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= values[positions + slot].astype(WORD_DTYPE) << np.uint64(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_idx] |= payload
    return words, np.searchsorted(starts, block_offsets).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into uint32 values. All words with the same selector are decoded together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint32)
    for selector, word_idx in _group_by_selector(selectors):
        positions = offsets[word_idx]
        payload = words[word_idx]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[positions + slot] = (payload >> np.uint64(slot * width)) & np.uint64(
                (1 << width) - 1
            )
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Group word indices by selector, skipping the zero-run selectors, which have no payload."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(SELECTOR_BIT_WIDTHS)) * SELECTOR_BIT_WIDTHS
    )
    return [
        (selector, np.flatnonzero(selectors == selector)) for selector in used_selectors
    ]


def _densest_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """For each start position, find the selector that packs the most values without crossing a block boundary."""
    num_values = len(values)
    max_count = int(SELECTOR_COUNTS[0])
    bit_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    # A block's first value must start a new word, so mark it as too wide in the lookahead.
    lookahead = np.concatenate([bit_widths, np.full(max_count, 64, np.uint8)])
    lookahead[block_offsets] = 64
    selectors = np.full(num_values, len(SELECTOR_COUNTS), np.uint8)
    max_widths = bit_widths
    prev_count = 1
    for count, width in zip(SELECTOR_COUNTS[::-1].tolist(), SELECTOR_BIT_WIDTHS[::-1]):
        for slot in range(prev_count, count):
            np.maximum(max_widths, lookahead[slot : slot + num_values], out=max_widths)
        fits, prev_count = max_widths <= width, count
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _word_starts(counts: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Find word start positions in all blocks at once, given how many values a word at each position would hold."""
    is_start = np.zeros(len(counts), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while (in_block := positions < ends).any():
        positions = positions[in_block]
        ends = ends[in_block]
        is_start[positions] = True
        positions = positions + counts[positions]
    return np.flatnonzero(is_start)
