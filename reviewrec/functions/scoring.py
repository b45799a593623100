"""Score a block of query vectors against a block of candidate vectors within one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewrec.functions import arrays

CHUNK_SCORES = 1 << 21
MAX_CHUNK_QUERIES = 512

# If more than this fraction of pairs passes the prefilter, a second matrix product is cheaper
# than scoring each pair individually.
DENSE_FRACTION = 1 / 40

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def concat_pairs(parts: Iterable[ScoredPairs]) -> ScoredPairs:
    empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return tuple(map(np.concatenate, zip(empty, *parts)))


def rank_within_runs(sorted_rows: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based position within its run of equal values."""
    return np.arange(1, len(sorted_rows) + 1) - np.searchsorted(
        sorted_rows, sorted_rows
    )


def _build_rare_term_corrector(
    candidates: pa.Table,
) -> Callable[[pa.Table], np.ndarray]:
    """Build a function that computes additive corrections from dot products to similarities.

    For sparse vectors, the last coordinate only bounds the contribution of rare terms. The exact
    contribution is computed using an inverted index of the candidates.
    """
    factors = [
        arrays.from_packed(candidates["vector"])[:, -1],
        candidates["rare_mean"].to_numpy(),
    ]
    candidate_rows, entries = arrays.flatten(candidates["rare"])
    encoded = entries.field("term").dictionary_encode()
    term_codes = encoded.indices.to_numpy()
    by_term = np.argsort(term_codes, kind="stable")
    candidate_rows, weights = (
        candidate_rows[by_term],
        entries.field("weight").to_numpy()[by_term],
    )
    offsets = np.searchsorted(
        term_codes[by_term], np.arange(len(encoded.dictionary) + 1)
    )

    def compute_corrections(queries: pa.Table) -> np.ndarray:
        query_factors = [
            arrays.from_packed(queries["vector"])[:, -1],
            queries["rare_mean"].to_numpy(),
        ]
        result = -np.column_stack(query_factors) @ np.vstack(factors)
        query_rows, query_entries = arrays.flatten(queries["rare"])
        codes = (
            pc.index_in(query_entries.field("term"), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        query_weights = query_entries.field("weight").to_numpy()
        for i in np.flatnonzero(codes >= 0):
            postings = slice(offsets[codes[i]], offsets[codes[i] + 1])
            result[query_rows[i], candidate_rows[postings]] += (
                query_weights[i] * weights[postings]
            )
        return result

    return compute_corrections


def find_pairs_above_threshold(
    queries: pa.Table,
    candidates: pa.Table,
    threshold_fn: Callable[[slice, np.ndarray, float], np.ndarray | float],
    candidate_thresholds: np.ndarray | None = None,
) -> Iterator[ScoredPairs]:
    """Yield (query indices, candidate indices, exact scores) for each chunk of queries.

    Pairs are prefiltered in single precision. ``threshold_fn(chunk, approx_scores, max_error)``
    receives scores within ``max_error`` of the exact values and returns the minimum score for
    each query. It may exclude pairs by setting their scores to negative infinity.

    Every pair that meets its query threshold or its entry in ``candidate_thresholds`` is returned,
    along with a few false positives. ``candidate_thresholds`` may be raised between chunks.
    """
    if not len(queries) or not len(candidates):
        return
    query_vecs = arrays.from_packed(queries["vector"])
    candidate_vecs = arrays.from_packed(candidates["vector"])
    candidate_vecs_f32 = candidate_vecs.astype(np.float32)
    max_error = (candidate_vecs.shape[1] + 8) * float(np.finfo(np.float32).eps) / 2
    corrector = (
        _build_rare_term_corrector(candidates)
        if "rare" in candidates.column_names
        else None
    )

    def relax_thresholds(thresholds: np.ndarray | float) -> np.ndarray:
        return (np.maximum(thresholds, -2.0) - max_error).astype(np.float32)

    chunk_size = max(1, min(MAX_CHUNK_QUERIES, CHUNK_SCORES // len(candidates)))
    for start in range(0, len(queries), chunk_size):
        chunk = slice(start, min(start + chunk_size, len(queries)))
        approx_scores = query_vecs[chunk].astype(np.float32) @ candidate_vecs_f32.T
        if corrector:
            approx_scores += (correction := corrector(queries[chunk]))
        query_thresholds = relax_thresholds(
            threshold_fn(chunk, approx_scores, max_error)
        )
        mask = approx_scores >= query_thresholds.reshape(-1, 1)
        if candidate_thresholds is not None:
            mask |= approx_scores >= relax_thresholds(candidate_thresholds)
        selected = np.flatnonzero(mask)
        rows, columns = np.divmod(selected, len(candidates))
        if len(selected) > DENSE_FRACTION * approx_scores.size:
            scores = (query_vecs[chunk] @ candidate_vecs.T).take(selected)
        else:
            scores = np.empty(len(selected))
            for batch, idx in arrays.batch_groups_by_length(
                rows, candidate_vecs.shape[1]
            ):
                scores[idx] = (
                    candidate_vecs.take(columns[idx], 0)
                    @ query_vecs[start + batch, :, None]
                )[:, :, 0]
        yield start + rows, columns, (
            scores + correction.take(selected) if corrector else scores
        )
