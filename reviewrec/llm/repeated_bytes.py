"""Exact substring deduplication across documents, using suffix arrays.

Merging the suffix arrays of every pair of shards would be quadratic, so suffixes are first
bucketed by minimizer: the minimum hash of a shorter substring, which is the same for equal strings.
Adjacent suffixes usually share a minimizer and are shuffled as one text segment, and segments with
a unique minimizer are not shuffled at all. Each bucket is split into shards; each shard gets a
suffix array and longest common prefixes (LCP), and is merged into the preceding shards by binary
search. Hashes are used only for partitioning: every match is verified on the actual bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reviewrec.llm import ragged, shards, suffix_arrays
from reviewrec.llm.hashing import hash_multiplier, mix_bits
from reviewrec.llm.texts import sliding_uint64_view

MATCH_BYTES = 50
SUFFIX_SHARD_BYTES = 1 << 19
# Minimizers are computed in blocks of this many positions, which also bounds the segment size.
_BLOCK = 1 << 15


def _compute_minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum half-length substring hash for each ``length``-byte window of ``data``."""
    width = max(1, length // 2)
    n_hashes = len(data) - width + 1
    packed_bytes = sliding_uint64_view(data) << 8 * max(0, 8 - width)
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in {*range(0, width - 8, 8), max(0, width - 8)}:
        hashes += packed_bytes[offset : offset + n_hashes] * hash_multiplier(offset)
    minimizers = mix_bits(hashes)
    span = 1
    target_span = length - width + 1
    while span < target_span:
        step = min(span, target_span - span)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    return minimizers


class _MinimizerShard:
    """A shard split into segments: runs of consecutive windows that share a minimizer."""

    def __init__(self, shard: pa.Table, length: int):
        self._length = length
        self._data, offsets = ragged.from_binary(shard["text"])
        split_points = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for block_start in range(0, len(self._data) - length + 1, _BLOCK):
            minimizers = _compute_minimizers(
                self._data[block_start : block_start + _BLOCK + length - 1], length
            )
            is_segment_start = ragged.is_run_start(minimizers)
            low, high = np.searchsorted(
                offsets, [block_start, block_start + len(minimizers)]
            )
            is_segment_start[offsets[low:high] - block_start] = True
            split_points.append(np.flatnonzero(is_segment_start) + block_start)
            anchors.append(minimizers[is_segment_start])

        starts = np.concatenate(split_points)
        row_indices = ragged.parent_indices_at(starts, offsets)
        remaining_windows = offsets[row_indices + 1] - length + 1 - starts
        window_counts = np.minimum(
            np.diff(starts, append=len(self._data)), remaining_windows
        )
        nonempty = window_counts > 0
        self._starts = starts[nonempty]
        self._counts = window_counts[nonempty]
        self._ids = shards.doc_id_sort_keys(shard)[row_indices[nonempty]]
        # Minimizers are biased toward small values, so rehash them for a uniform distribution.
        self.anchors = mix_bits(np.concatenate(anchors)[nonempty])

    def candidates(self, is_shared: np.ndarray) -> shards.Candidates:
        starts = self._starts[is_shared]
        sizes = self._counts[is_shared] + self._length - 1
        chunks = [
            self._data[ragged.concat_ranges(starts[batch], sizes[batch])]
            for batch in ragged.slices_by_size(sizes, SUFFIX_SHARD_BYTES)
        ]
        segments = ragged.to_binary(
            np.concatenate([self._data[:0], *chunks]), ragged.lengths_to_offsets(sizes)
        )
        return shards.Candidates(
            self.anchors[is_shared], segments, self._ids[is_shared], starts, sizes
        )


class _SuffixSearch:
    content_type = pa.binary()
    result_columns = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {shards.SPANS_TYPE}, kept binary"

    def __init__(self, length: int, suffix_shard_bytes: int):
        self._length = length
        self._suffix_shard_bytes = suffix_shard_bytes

    def view(self, shard: pa.Table) -> _MinimizerShard:
        return _MinimizerShard(shard, self._length)

    def _first_ids(self, segments: pa.Array, ids: np.ndarray) -> np.ndarray:
        """Return the first document id containing each window; ``segments`` must be in id order."""
        suffix_index = suffix_arrays.MergedSuffixes(self._length)
        first_ids = [ids[:0]]
        sizes = pc.binary_length(segments).to_numpy()
        for batch in ragged.slices_by_size(sizes, self._suffix_shard_bytes):
            data, offsets = ragged.from_binary(segments[batch])
            window_doc_ids = np.repeat(ids[batch], sizes[batch] - self._length + 1)
            first_ids.append(
                suffix_index.add(
                    data, ragged.window_starts(offsets, self._length), window_doc_ids
                )
            )
        return np.concatenate(first_ids)

    def compare(self, segments: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        sort_order = np.argsort(ids, kind="stable")
        segments = segments.take(sort_order)
        ids = ids[sort_order]
        window_counts = pc.binary_length(segments).to_numpy() - self._length + 1

        # Deduplicate segments so that identical ones share their suffix array entries.
        codes = ragged.factorize(segments)
        unique_indices = np.unique(codes, return_index=True)[1]
        first_ids = self._first_ids(segments.take(unique_indices), ids[unique_indices])
        window_indices = ragged.concat_ranges(
            ragged.lengths_to_offsets(window_counts[unique_indices])[codes],
            window_counts,
        )
        duplicate_indices = np.flatnonzero(
            first_ids[window_indices] < np.repeat(ids, window_counts)
        )

        offsets = ragged.lengths_to_offsets(window_counts)
        starts, ends = ragged.merge_spans(
            duplicate_indices, duplicate_indices + 1, offsets
        )
        segment_indices = ragged.parent_indices_at(starts, offsets)
        return (
            sort_order[segment_indices],
            starts - offsets[segment_indices],
            ends - starts + self._length - 1,
        )

    def remove(self, shard: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        data, offsets = ragged.from_binary(shard["text"])
        starts, ends = ragged.merge_spans(starts, ends, offsets)
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": ragged.segment_sums(
                    ends - starts, np.searchsorted(starts, offsets)
                ),
                "spans": shards.group_spans_by_document(starts, ends, offsets),
                "kept": shards.remove_spans(data, offsets, starts, ends),
            }
        )


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = MATCH_BYTES,
    shard_bytes: int = shards.SHARD_BYTES,
    suffix_shard_bytes: int = SUFFIX_SHARD_BYTES,
) -> DataFrame:
    """Remove every ``length``-byte substring that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original input. Matches never cross document boundaries,
    and repeats within a single text do not count.

    Returns (doc_id, n_bytes, n_removed, spans, kept): ``spans`` are the maximal removed ranges
    as half-open byte offsets, and ``kept`` is the remaining content. It is binary because a removal
    may split a multi-byte character. Texts shorter than ``length`` bytes are unchanged. Rows with
    the same id, including null, are not deduplicated against each other.

    Null texts are treated as empty, null ids are preserved, and duplicate rows each produce a
    result. Other columns are not read, and empty input returns no rows.
    """
    if not 1 <= length <= suffix_arrays.MAX_BYTES - _BLOCK:
        raise ValueError(f"length must be from 1 to {suffix_arrays.MAX_BYTES - _BLOCK}")
    return shards.remove_repeats(
        docs, _SuffixSearch(length, suffix_shard_bytes), shard_bytes
    )
