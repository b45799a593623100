"""Word-level passage deduplication using difference-cover anchors.

A difference cover modulo a period contains a pair of residues for every possible difference. So
for any two identical windows, some offset below the period aligns both with cover positions, and
the shorter n-grams starting there (the anchors) are also identical. Only anchors are hashed across
the whole corpus. Repeated anchors are then expanded to the windows that contain them.
See Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking" (2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewrec.llm import ragged, shards
from reviewrec.llm.hashing import hash_windows, hash_words
from reviewrec.llm.texts import split_words, find_word_offsets

WINDOW_WORDS = 20
# Shorter anchors would match by chance too often to prune candidates effectively.
MIN_ANCHOR_WORDS = 8

# Perfect difference sets keyed by period; these are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_FINGERPRINT = pa.binary(16)


class _AnchoredShard:
    def __init__(self, shard: pa.Table, window: int, period: int):
        words = split_words(shard["text"].chunk(0))
        self._window = window
        self._period = period
        self._bounds = words.bounds
        self._ids = shards.doc_id_sort_keys(shard)
        self._halves = [half[words.codes] for half in hash_words(words.vocabulary)]

        anchor_words = window - period + 1
        starts = ragged.window_starts(words.bounds, anchor_words)
        residues = (
            starts - words.bounds[ragged.parent_indices_at(starts, words.bounds)]
        ) % period
        self._starts = starts[np.isin(residues, DIFFERENCE_COVERS[period])]
        self.anchors = hash_windows(self._halves[0], self._starts, range(anchor_words))

    def _extend(self, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the sorted start positions of all windows containing one of the given anchors."""
        row_indices = ragged.parent_indices_at(anchor_starts, self._bounds)
        min_starts = np.maximum(
            anchor_starts - self._period + 1, self._bounds[row_indices]
        )
        max_starts = np.minimum(
            anchor_starts, self._bounds[row_indices + 1] - self._window
        )
        is_valid = min_starts <= max_starts
        starts, ends = ragged.merge_spans(
            min_starts[is_valid], max_starts[is_valid] + 1, self._bounds
        )
        return ragged.concat_ranges(starts, ends - starts)

    def candidates(self, is_shared: np.ndarray) -> shards.Candidates:
        starts = self._extend(self._starts[is_shared])
        row_indices = ragged.parent_indices_at(starts, self._bounds)
        hash_halves = [
            hash_windows(half, starts, range(self._window)) for half in self._halves
        ]
        buffers = [None, pa.py_buffer(np.column_stack(hash_halves).ravel())]
        fingerprints = pa.Array.from_buffers(_FINGERPRINT, len(starts), buffers)
        doc_window_codes = ragged.factorize(
            ragged.factorize(fingerprints) << 32 | row_indices
        )
        is_duplicate = ragged.min_by_group(doc_window_codes, starts) < starts
        lengths = np.full(len(starts), self._window)
        return shards.Candidates(
            hash_halves[0],
            fingerprints,
            self._ids[row_indices],
            starts,
            lengths,
            is_duplicate,
        )


class _PassageSearch:
    content_type = _FINGERPRINT
    result_columns = f"doc_id bigint, n_words bigint, n_removed bigint, spans {shards.SPANS_TYPE}, text string"

    def __init__(self, window: int):
        self._window = window
        valid_periods = [
            p for p in DIFFERENCE_COVERS if window - p + 1 >= MIN_ANCHOR_WORDS
        ]
        self._period = max(valid_periods, default=1)

    def view(self, shard: pa.Table) -> _AnchoredShard:
        return _AnchoredShard(shard, self._window, self._period)

    def compare(
        self, fingerprints: pa.Array, ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        duplicate_indices = np.flatnonzero(
            ragged.min_by_group(ragged.factorize(fingerprints), ids) < ids
        )
        return (
            duplicate_indices,
            np.zeros_like(duplicate_indices),
            np.full(len(duplicate_indices), self._window),
        )

    def remove(self, shard: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        data, byte_offsets = ragged.from_binary(shard["text"])
        word_starts, word_ends = find_word_offsets(data, byte_offsets)
        offsets = np.searchsorted(word_starts, byte_offsets)
        starts, ends = ragged.merge_spans(starts, ends, offsets)
        deduped_texts = shards.remove_spans(
            data, byte_offsets, word_starts[starts], word_ends[ends - 1]
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": ragged.segment_sums(
                    ends - starts, np.searchsorted(starts, offsets)
                ),
                "spans": shards.group_spans_by_document(starts, ends, offsets),
                "text": deduped_texts.view(pa.string()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = shards.SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position within the text, so the first
    occurrence of a passage is kept. Matching uses 128-bit fingerprints of the original input.

    Returns (doc_id, n_words, n_removed, spans, text): ``spans`` are the removed ranges as
    half-open word positions, and ``text`` is the remaining text, with its whitespace and line
    breaks preserved. Texts shorter than ``window`` words are unchanged. Rows with the same id,
    including null, are not deduplicated against each other.

    Null texts are treated as empty, null ids are preserved, and duplicate rows each produce a
    result. Other columns are not read, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    return shards.remove_repeats(docs, _PassageSearch(window), shard_bytes)
