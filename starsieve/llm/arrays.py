"""Helpers for accessing Arrow binary arrays and packed token ids as NumPy buffers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Chunk size for vectorized operations, which need many times their input size in temporary memory.
CHUNK_BYTES = 2**22


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a string or binary array without nulls."""
    if len(values) == 0:
        return np.zeros(1, np.int32), np.zeros(0, np.uint8)
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive ``group_offsets`` into one value per group."""
    offsets, data = buffers(values)
    return binary_array(offsets[group_offsets], data)


def rows_as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert each row of a byte matrix to a binary value."""
    n_rows, width = matrix.shape
    return binary_array(np.arange(n_rows + 1) * width, matrix.ravel())


def binary_as_rows(values: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix."""
    return buffers(values)[1].reshape(len(values), -1)


def portions(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding their last row, is below ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.unique(offsets // limit, return_index=True)[1].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy()
