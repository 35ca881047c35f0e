"""Ragged arrays: flat `values` with `bounds`, where row i is `values[bounds[i]:bounds[i + 1]]`."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(bounds) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices where a row starts or a value differs from the previous one."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[bounds] = True
    return np.flatnonzero(is_run_start[:-1])


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and bounds of an Arrow list array, treating nulls as empty."""
    return lists.flatten(), sizes_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap each row's bytes in an Arrow binary array (zero-copy)."""
    offsets = np.asarray(bounds, np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def from_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and bounds of an Arrow string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
