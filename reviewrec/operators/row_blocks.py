"""Subspace iteration for a tall sparse matrix whose basis is small enough to broadcast.

Rows are materialized once, in blocks, and never shuffled. In each iteration, every task multiplies
its blocks by the basis, applies their transposes, and sums the results. Shuffle size therefore
depends on the number of columns and cores, not rows. The shift and momentum match `spectral`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewrec.functions.arrays import from_blob, sparse_product, to_blob
from reviewrec.operators import spectral
from reviewrec.operators.spectral import SolverConfig, descending_eigenpairs
from reviewrec.runtime import parallelism

SLICE_COLUMNS = 1024

_SLICE_SCHEMA = "start bigint, part binary"


def _sum_partials(parts: pa.Table) -> pa.Table:
    total = sum(from_blob(part.as_buffer())[0] for part in parts["part"])
    return pa.table({"start": parts["start"][:1], "part": [to_blob(total)]})


def _transpose_multiply(
    blocks: DataFrame, num_columns: int, get_row_vectors: Callable
) -> np.ndarray:
    """Multiply A' by the vectors ``get_row_vectors(rows, columns, values)`` returns per block."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for block in (block for batch in batches for block in batch[0]):
            rows, columns, values = from_blob(block.as_buffer())
            part = sparse_product(
                columns,
                rows,
                values,
                get_row_vectors(rows, columns, values),
                num_columns,
            )
            total = part if total is None else np.add(total, part, out=total)
        if total is not None:
            for start in range(0, num_columns, SLICE_COLUMNS):
                part = to_blob(total[start : start + SLICE_COLUMNS])
                yield pa.record_batch({"start": [start], "part": [part]})

    partials = blocks.coalesce(parallelism(blocks.sparkSession)).mapInArrow(
        multiply_partition, _SLICE_SCHEMA
    )
    slices = (
        partials.groupBy("start")
        .applyInArrow(_sum_partials, _SLICE_SCHEMA)
        .toArrow()
        .sort_by("start")
    )
    return np.concatenate([from_blob(part.as_buffer())[0] for part in slices["part"]])


def _random_sketch(
    blocks: DataFrame, num_columns: int, width: int, seed: int
) -> np.ndarray:
    """Multiply A' by random vectors weighted by squared row norm.

    The weighting favours high-norm rows, which also dominate the leading eigenvectors.
    """

    def sample_vectors(
        rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        squared_norms = np.bincount(rows, values**2)
        rng = np.random.default_rng([seed, len(rows), columns.sum()])
        return rng.standard_normal((len(squared_norms), width)) * squared_norms[:, None]

    return _transpose_multiply(blocks, num_columns, sample_vectors)


def _gram_multiply(blocks: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix A'A by ``basis``."""
    broadcast_basis = blocks.sparkSession.sparkContext.broadcast(basis)

    def project_rows(
        rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        return sparse_product(
            rows, columns, values, broadcast_basis.value, rows.max() + 1
        )

    try:
        return _transpose_multiply(blocks, len(basis), project_rows)
    finally:
        broadcast_basis.destroy()


def leading_eigenpairs(
    blocks: DataFrame, column_sums: np.ndarray, config: SolverConfig, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the leading eigenvalues and eigenvectors of A'A.

    Eigenvectors are returned as columns, signed so that their largest-magnitude entry is positive.

    Each row of ``blocks`` is a non-empty blob of (rows, columns, values), with row indices
    starting at 0. ``column_sums`` holds the column sums of A.
    """
    basis = np.linalg.qr(_random_sketch(blocks, len(column_sums), config.width, seed))[
        0
    ]
    prev_basis = np.zeros_like(basis)
    eigvals = np.zeros(0)
    prev_change = 0.0
    prev_shift = 0.0
    for _ in range(spectral.MAX_ITERATIONS):
        centring = np.outer(column_sums, column_sums @ basis) / (
            config.centre_over or math.inf
        )
        gram_product = _gram_multiply(blocks, np.ascontiguousarray(basis)) - centring
        prev_eigvals, (eigvals, rotation) = eigvals, descending_eigenpairs(
            basis.T @ gram_product
        )
        change = spectral.relative_change(
            config, prev_eigvals[: config.count], eigvals[: config.count]
        )
        if max(change, prev_change / spectral.SLOWDOWN_FACTOR) <= config.tolerance:
            eigvecs = basis @ rotation[:, : config.count]
            signs = np.where(-eigvecs.min(axis=0) > eigvecs.max(axis=0), -1.0, 1.0)
            return eigvals[: config.count], eigvecs * signs
        shift = eigvals[-1] / 2 if len(eigvals) == config.width else 0.0
        filtered = gram_product - shift * basis - shift * prev_shift / 4 * prev_basis
        next_basis, r_factor = np.linalg.qr(filtered @ rotation)
        basis, prev_basis = next_basis, basis @ rotation @ np.linalg.pinv(r_factor)
        prev_change = change if math.isfinite(change) else 0.0
        prev_shift = shift
    raise RuntimeError(
        f"the eigenvalues still moved after {spectral.MAX_ITERATIONS} passes"
    )
