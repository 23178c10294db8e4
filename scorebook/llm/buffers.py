"""Conversions between Arrow string or binary arrays and flat NumPy buffers."""

import numpy as np
import pyarrow as pa


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gather_and_concat(
    table: pa.Array, indices: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up ``indices`` in ``table`` and concatenate the values in each group delimited by ``offsets``."""
    data, byte_offsets = flatten_bytes(table.take(indices))
    return split_bytes(data, byte_offsets[offsets])
