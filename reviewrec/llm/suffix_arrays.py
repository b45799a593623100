"""Build per-shard suffix arrays over bytes and merge them across shards."""

from __future__ import annotations

import numpy as np

from reviewrec.llm import ragged
from reviewrec.llm.texts import sliding_uint64_view

# Group, rank and position are packed into one 64-bit sort key.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
_INITIAL_DEPTH = 5
_LANE_LENGTH = 64

MAX_BYTES = _FIELD_MASK - _INITIAL_DEPTH


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order.

    Uses prefix doubling. Suffixes are first grouped by their leading bytes. Each pass sorts the
    groups that are still tied by the rank of the suffix ``depth`` bytes later, skipping groups that
    are fully sorted. See Larsson and Sadakane, "Faster Suffix Sorting" (2007).
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard may hold {MAX_BYTES} bytes, not {size}")
    suffix_array = np.empty(size, np.int32)
    # Sentinel ranks decrease past the end, so a suffix sorts before longer ones it is a prefix of.
    rank = np.empty(size + _INITIAL_DEPTH, np.int32)
    rank[size:] = np.arange(_INITIAL_DEPTH)[::-1]

    slots = np.arange(size, dtype=np.int32)
    prefixes = sliding_uint64_view(data)[:size].byteswap() >> (64 - 8 * _INITIAL_DEPTH)
    keys = prefixes.view(np.int64) << _FIELD_BITS | slots
    depth = _INITIAL_DEPTH
    while len(slots):
        keys.sort()
        suffixes = keys & _FIELD_MASK
        is_group_start = ragged.is_run_start(keys >> _FIELD_BITS)
        groups = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots] = suffixes
        rank[suffixes] = groups + _INITIAL_DEPTH
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = groups[tied].astype(np.int64) << _FIELD_BITS | rank[depth:][suffixes]
        keys = keys << _FIELD_BITS | suffixes
        depth = 2 * depth
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, capped at ``limit`` bytes.

    The length decreases by at most one between consecutive text positions, so each comparison
    resumes from that bound. The text is split into lanes to vectorise the scan. See Kasai et al.,
    "Linear-Time Longest-Common-Prefix Computation in Suffix Arrays" (2001).
    """
    size = len(data)
    windows = sliding_uint64_view(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.empty(size, np.int32)
    lane_lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lane_lcp = np.clip(lane_lcp[: len(starts)] - 1, 0, max_lcp)
        lanes = np.arange(len(starts))
        while len(lanes):
            offsets = lane_lcp[lanes]
            diff_bits = (
                windows[starts[lanes] + offsets] ^ windows[prev_starts[lanes] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            lane_lcp[lanes] = offsets = offsets + equal_bytes
            lanes = lanes[(diff_bits == 0) & (offsets < max_lcp[lanes])]
        lcp[step::_LANE_LENGTH] = lane_lcp = np.minimum(lane_lcp, max_lcp)
    return lcp[suffix_array]


class MergedSuffixes:
    """A sorted index of distinct ``length``-byte substrings and their minimum ids across shards."""

    def __init__(self, length: int):
        self._length = length
        self._strings = np.empty(0, f"S{length}")
        self._first_ids = np.empty(0, np.int64)

    def add(self, data: np.ndarray, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Index the substrings at ``starts`` and return the minimum id seen so far for each."""
        suffix_array = build_suffix_array(data)
        run_ids = np.cumsum(
            build_lcp_array(data, suffix_array, self._length) < self._length,
            dtype=np.int32,
        )
        input_indices = np.full(len(data), -1, np.int32)
        input_indices[starts] = np.arange(len(starts))
        input_indices = input_indices[suffix_array]
        selected = np.flatnonzero(input_indices >= 0)
        input_indices = input_indices[selected]
        run_starts = np.flatnonzero(ragged.is_run_start(run_ids[selected]))

        windows = np.lib.stride_tricks.sliding_window_view(data, self._length)
        strings = (
            windows[starts[input_indices[run_starts]]].view(self._strings.dtype).ravel()
        )
        min_ids = self._merge(
            strings, np.minimum.reduceat(ids[input_indices], run_starts)
        )
        first_ids = np.empty(len(starts), np.int64)
        first_ids[input_indices] = np.repeat(
            min_ids, np.diff(run_starts, append=len(input_indices))
        )
        return first_ids

    def _merge(self, strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Upsert sorted, distinct strings by binary search and return the minimum id of each."""
        positions = np.searchsorted(self._strings, strings)
        exists = positions < len(self._strings)
        exists[exists] = self._strings[positions[exists]] == strings[exists]
        ids[exists] = np.minimum(ids[exists], self._first_ids[positions[exists]])
        self._first_ids[positions[exists]] = ids[exists]
        self._strings = np.insert(self._strings, positions[~exists], strings[~exists])
        self._first_ids = np.insert(self._first_ids, positions[~exists], ids[~exists])
        return ids
