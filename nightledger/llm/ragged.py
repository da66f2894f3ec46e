"""Ragged arrays stored as a flat array plus *bounds*: segment ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def get_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def get_segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def reduce_segments(
    operation: np.ufunc,
    values: np.ndarray,
    bounds: np.ndarray,
    dtype: type | None = None,
) -> np.ndarray:
    """Reduce each segment to one value. Empty segments reduce to zero."""
    non_empty = bounds[:-1] < bounds[1:]
    results = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    results[non_empty] = operation.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return results


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which all ``columns`` are constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of an Arrow string or binary array. Nulls are treated as empty."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return an Arrow binary array holding the raw bytes of each segment."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def iter_bounded_slices(
    strings: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Yield consecutive slices of whole strings, each at most ``max_bytes`` excluding its first string."""
    ends = np.cumsum(pc.binary_length(strings).fill_null(0).to_numpy(), dtype=np.int64)
    if len(ends):
        target_bytes = ends[-1] // (ends[-1] // max_bytes + 1) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise(find_run_bounds(ends // target_bytes).tolist())
        )
