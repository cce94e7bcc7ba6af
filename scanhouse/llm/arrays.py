"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus segment lengths."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(lengths), dtype or values.dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes and offsets (see :func:`lengths_to_offsets`). Nulls count as empty."""
    column = whole(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, delimited by ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def list_column(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_column(matrix: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per matrix row."""
    return list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return whole(column).flatten().to_numpy().reshape(len(column), -1)
