"""Ragged arrays: variable-length lists stored as one flat array plus list ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list containing each of ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    nonempty = np.flatnonzero(np.diff(offsets))
    totals[nonempty] = np.add.reduceat(values, offsets[nonempty], dtype=totals.dtype)
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within one list."""
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def min_by_group(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element, grouping by the dense ``codes``."""
    group_min = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(group_min, codes, values)
    return group_min[codes]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each list and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = is_run_start(parent_indices_at(starts, offsets))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``; an oversized element gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per list of bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return (bytes, offsets) for a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
