"""Compute the leading eigenvectors of A'A for a large sparse matrix A by subspace iteration.

The basis has one vector per column of A and is partitioned by column panel. Each iteration
multiplies it by A and by A', with a Chebyshev shift and momentum to damp the unwanted part of the
spectrum. Only small aggregates, sized by the basis width, are collected to the driver. See Halko,
Martinsson and Tropp, "Finding Structure with Randomness" (2011), and Xu et al., "Accelerated
Stochastic Power Iteration" (2018).

When entries have multiple channels, A is their weighted sum, and each iteration also updates the
channel weights to the unit vector that maximizes the energy captured by the basis.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewrec.folders import ScratchPath
from reviewrec.functions.arrays import from_blob, sparse_product, to_blob, to_lists
from reviewrec.operators.panels import (
    BLOCK_SCHEMA,
    PANEL_SCHEMA,
    Links,
    PanelMatrix,
    address,
    gather,
    links_of,
    scatter,
)
from reviewrec.runtime import checkpoint_to_parquet

# Eigenvalues below this fraction of the largest are treated as zero.
ZERO_EIGENVALUE_RTOL = 1e-11
MIX_TOLERANCE = 2e-3
MAX_ITERATIONS = 200
FAN_IN = 16
MIN_LEAN = 0.03

# Momentum makes convergence uneven, so the previous change must be within this factor of tolerance.
SLOWDOWN_FACTOR = 8

_STATE_SCHEMA = f"{PANEL_SCHEMA}, image binary, basis binary, sums binary"
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_SUMS_SENDER_ID = -1
_PREVIOUS_WAVES_ID = -2


@dataclass(frozen=True)
class SolverConfig:
    """Settings for computing ``count`` eigenvectors from a basis of ``width`` vectors.

    Iteration stops when the relative change of every eigenvalue, or of their sum if ``pooled``,
    is within ``tolerance``. If ``centre_over`` is set, A has that many rows, including empty ones,
    and its columns are mean-centered. ``skewed_columns`` indicates that A is dominated by a few
    columns rather than a few rows; it only affects initialization.
    """

    count: int
    width: int
    tolerance: float
    pooled: bool = False
    centre_over: int | None = None
    dtype: type = np.float64
    skewed_columns: bool = False


@dataclass(frozen=True)
class _IterationParams:
    """Parameters for one iteration, which computes::

    basis = previous image @ to_basis              (orthonormal)
    image = A'(A basis - mean) - shift * basis - momentum * (previous basis @ to_basis)
    """

    to_basis: np.ndarray
    mix: np.ndarray
    mean: np.ndarray
    shift: float = 0.0
    momentum: float = 0.0


@dataclass(frozen=True)
class _IterationState:
    """The basis and its image in ``count`` column panels, with aggregates over all panels.

    The ``row`` aggregates are computed from A times the basis, so the eigenvalues of ``row_gram``
    are the current estimates. ``channel_gram`` is the Gram matrix of the channels, restricted to
    the leading components.
    """

    panels: DataFrame
    count: int
    folder: ScratchPath
    image_gram: np.ndarray
    image_totals: np.ndarray
    row_gram: np.ndarray
    row_totals: np.ndarray
    channel_gram: np.ndarray


@dataclass(frozen=True)
class EigenResult:
    """Non-zero eigenvalues in descending order, and their optimal channel weights.

    ``last_mix`` holds the weights used to compute the eigenvalues, one small update before ``mix``.
    """

    values: np.ndarray
    mix: np.ndarray
    last_mix: np.ndarray
    state: _IterationState
    rotation: np.ndarray

    def vectors(self) -> DataFrame:
        """Return (key, vector) per column. Each component's largest-magnitude entry is positive."""
        return _sign_normalized_vectors(
            self.state.panels, self.state.count, self.rotation[:, : len(self.values)]
        )

    def row_vectors(self, matrix: PanelMatrix, dtype: type) -> DataFrame:
        """Like `vectors`, but return the left singular vectors. Costs half an extra iteration."""
        channel_weights = self.last_mix

        def project_row_panel(panel: pa.Table, blocks: pa.Table) -> pa.Table:
            product = _row_products(links_of(panel), blocks, channel_weights, dtype)[1]
            return pa.table({"keys": panel["keys"], "basis": [to_blob(product)]})

        def project_wave(wave: range) -> DataFrame:
            basis_blocks = _map_panels(
                self.state.panels.select("panel", "links", "basis"),
                lambda panel: _scatter_to_row_panels(
                    panel, _read_panel_array(panel, "basis"), wave
                ),
                BLOCK_SCHEMA,
            )
            schema = "keys array<string>, basis binary"
            products = matrix.meet(
                matrix.rows_in(wave), basis_blocks, project_row_panel, schema
            )
            return checkpoint_to_parquet(
                products, "products", **_UNCOMPRESSED_PARQUET_OPTIONS
            )[0]

        waves = matrix.waves(len(self.rotation) * np.dtype(dtype).itemsize)
        scaled_rotation = self.rotation[:, : len(self.values)] / np.sqrt(self.values)
        return _sign_normalized_vectors(
            reduce(DataFrame.union, map(project_wave, waves)),
            matrix.panels,
            scaled_rotation,
        )


def _sign_normalized_vectors(
    panels: DataFrame, num_panels: int, rotation: np.ndarray
) -> DataFrame:
    """Return the rotated ``basis`` as (key, vector) rows.

    Signs are flipped so that each component's largest-magnitude entry is positive.
    """

    def compute_extrema(panel: pa.Table) -> pa.Table:
        rotated = _read_panel_array(panel, "basis") @ rotation
        return _sums_table(rotated.max(axis=0), (-rotated).max(axis=0))

    panel_extrema = _map_panels(panels.select("basis"), compute_extrema, "sums binary")
    maxima, negated_minima = _tree_reduce(panel_extrema, num_panels, np.maximum)
    signed_rotation = rotation * np.where(negated_minima > maxima, -1.0, 1.0)

    def to_vector_rows(panel: pa.Table) -> pa.Table:
        vectors = to_lists(_read_panel_array(panel, "basis") @ signed_rotation)
        return pa.table({"key": panel["keys"][0].values, "vector": vectors})

    return _map_panels(
        panels.select("keys", "basis"),
        to_vector_rows,
        "key string, vector array<double>",
    )


def _read_panel_array(panel: pa.Table, column: str) -> np.ndarray:
    return from_blob(panel[column][0].as_py())[0]


def _sums_table(*arrays: np.ndarray) -> pa.Table:
    return pa.table({"sums": pa.array([to_blob(*arrays)], pa.binary())})


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    matrix_f64 = matrix.astype(np.float64, copy=False)
    return matrix_f64.T @ matrix_f64


def _map_panels(
    panels: DataFrame, panel_fn: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from panel_fn(pa.table(batch.slice(i, 1))).to_batches(4096)

    return panels.mapInArrow(map_partition, schema)


def _tree_reduce(
    df: DataFrame, num_partials: int, merge_fn: np.ufunc = np.add
) -> list[np.ndarray]:
    """Tree-reduce the ``sums`` arrays of ``num_partials`` rows, so few rows reach the driver."""

    def merge_blobs(blobs: Iterable[bytes]) -> list[np.ndarray]:
        result: list[np.ndarray] = []
        for arrays in map(from_blob, blobs):
            result = list(map(merge_fn, result, arrays)) if result else arrays
        return result

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if arrays := merge_blobs(
            blob.as_py() for batch in batches for blob in batch["sums"]
        ):
            yield from _sums_table(*arrays).to_batches()

    df = df.select("sums")
    while num_partials > FAN_IN:
        num_partials = math.ceil(num_partials / FAN_IN)
        df = df.repartition(num_partials).mapInArrow(reduce_partition, "sums binary")
    return merge_blobs(df.toArrow()["sums"].to_pylist())


def descending_eigenpairs(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a small symmetric matrix's positive eigenvalues and their vectors, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric)
    positive_indices = np.flatnonzero(
        eigenvalues > ZERO_EIGENVALUE_RTOL * eigenvalues.max(initial=0.0)
    )[::-1]
    return eigenvalues[positive_indices], eigenvectors[:, positive_indices]


def _optimal_channel_weights(channel_gram: np.ndarray) -> np.ndarray:
    weights = np.linalg.eigh(channel_gram)[1][:, -1]
    return weights * np.sign(weights[np.abs(weights).argmax()])


def _scatter_to_row_panels(panel: pa.Table, basis: np.ndarray, wave: range) -> pa.Table:
    """Split a column panel's vectors into blocks for the row panels in ``wave`` that need them."""
    links = links_of(panel).among(wave)
    partial_products = sparse_product(
        links.slot, links.key, links.values[:, 0], basis, links.slots
    )
    return scatter(panel, links, partial_products)


def _row_products(
    links: Links, blocks: pa.Table, channel_weights: np.ndarray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row panel's slice of A times the basis, per channel and as a weighted sum."""
    basis = gather(blocks, links, dtype)
    channel_products = sparse_product(
        links.key, links.slot, links.values, basis, links.keys
    )
    return channel_products, channel_weights.astype(dtype) @ channel_products


def _scatter_to_column_panels(
    panel: pa.Table,
    links: Links,
    channel_weights: np.ndarray,
    vectors: np.ndarray,
    *sums: np.ndarray,
) -> pa.Table:
    """Scatter a row panel's contribution to A' times ``vectors``, and send ``sums`` to one peer."""
    partial_products = sparse_product(
        links.slot, links.key, links.values @ channel_weights, vectors, links.slots
    )
    sums_recipient = links.peers[panel["panel"][0].as_py() % len(links.peers)]
    sums_block = address([sums_recipient], _SUMS_SENDER_ID, [to_blob(*sums)])
    return pa.concat_tables([scatter(panel, links, partial_products), sums_block])


def _build_state_row(
    panel: pa.Table,
    links: Links,
    blocks: pa.Table,
    image: np.ndarray,
    basis: np.ndarray,
    row_sums: list[np.ndarray],
) -> pa.Table:
    """Build a column panel's new state, with its own sums and those received from row panels."""
    for i in np.flatnonzero(blocks["sender"].to_numpy() == _SUMS_SENDER_ID):
        row_sums = list(map(np.add, row_sums, from_blob(blocks["block"][i].as_py())))
    sums = to_blob(_gram_matrix(image), links.key_totals @ image, *row_sums)
    row = panel.select(["panel", "keys", "links"])
    for name, blob in (
        ("image", to_blob(image)),
        ("basis", to_blob(basis)),
        ("sums", sums),
    ):
        row = row.append_column(name, pa.array([blob], pa.binary()))
    return row


def _sum_row_panel_blocks(links: Links, blocks: pa.Table, dtype: type) -> np.ndarray:
    """Sum the blocks a column panel received from row panels in the current and previous waves."""
    senders = blocks["sender"].to_numpy()
    previous_wave_indices = np.flatnonzero(senders == _PREVIOUS_WAVES_ID)
    partial_sums = [
        from_blob(blocks["block"][i].as_py())[0] for i in previous_wave_indices
    ]
    if len(peers := senders[senders >= 0]):
        links = links.among(range(peers.min(), peers.max() + 1))
        partial_products = gather(blocks, links, dtype)
        partial_sums.append(
            sparse_product(
                links.key, links.slot, links.values[:, 0], partial_products, links.keys
            )
        )
    return reduce(np.add, partial_sums)


def _materialize_state(
    matrix: PanelMatrix,
    config: SolverConfig,
    panels: DataFrame,
    build_wave_blocks: Callable[[range], DataFrame],
    update_fn: Callable,
) -> _IterationState:
    """Accumulate each wave's blocks by column panel and checkpoint the state from ``update_fn``."""

    def accumulate_blocks(panel: pa.Table, blocks: pa.Table) -> pa.Table:
        panel_id = panel["panel"][0].as_py()
        if not len(blocks):
            return address([], panel_id, [])
        sums = (
            blocks["block"]
            .filter(blocks["sender"].to_numpy() == _SUMS_SENDER_ID)
            .to_pylist()
        )
        running_total = to_blob(
            _sum_row_panel_blocks(links_of(panel), blocks, config.dtype)
        )
        forwarded_sums = address([panel_id] * len(sums), _SUMS_SENDER_ID, sums)
        return pa.concat_tables(
            [address([panel_id], _PREVIOUS_WAVES_ID, [running_total]), forwarded_sums]
        )

    first_wave, *remaining_waves = matrix.waves(
        2 * config.width * np.dtype(config.dtype).itemsize
    )
    blocks, previous_checkpoint = build_wave_blocks(first_wave), None
    for wave in remaining_waves:
        summed = matrix.meet(
            matrix.column_panels.drop("keys"), blocks, accumulate_blocks, BLOCK_SCHEMA
        )
        accumulated, checkpoint = checkpoint_to_parquet(
            summed, "image", **_UNCOMPRESSED_PARQUET_OPTIONS
        )
        if previous_checkpoint:
            previous_checkpoint.remove()
        blocks, previous_checkpoint = (
            build_wave_blocks(wave).union(accumulated),
            checkpoint,
        )
    updated = matrix.meet(panels, blocks, update_fn, _STATE_SCHEMA)
    panels, checkpoint = checkpoint_to_parquet(
        updated, "basis", **_UNCOMPRESSED_PARQUET_OPTIONS
    )
    if previous_checkpoint:
        previous_checkpoint.remove()
    return _IterationState(
        panels, matrix.panels, checkpoint, *_tree_reduce(panels, matrix.panels)
    )


def _random_sketch(
    matrix: PanelMatrix, config: SolverConfig, channel_weights: np.ndarray, seed: int
) -> _IterationState:
    """Compute the initial state as A' times random vectors.

    The sketch is weighted towards the highest-norm rows or columns, which dominate the solution.
    """
    top_k = math.ceil(config.width / matrix.panels)
    empty_sums = [np.zeros(0)] * 3
    tiny = np.finfo(np.float32).tiny

    def importance_weights(squared_norms: np.ndarray) -> np.ndarray:
        return np.clip(
            squared_norms / np.sort(squared_norms)[-top_k:][0], MIN_LEAN, 1.0
        )

    def sketch_row_panel(panel: pa.Table) -> pa.Table:
        links = links_of(panel)
        rng = np.random.default_rng([seed, panel["panel"][0].as_py()])
        vectors = rng.standard_normal((links.keys, config.width))
        if not config.skewed_columns:
            vectors *= importance_weights(
                np.bincount(links.key, (links.values @ channel_weights) ** 2) + tiny
            )[:, None]
        return _scatter_to_column_panels(
            panel, links, channel_weights, vectors.astype(config.dtype), *empty_sums
        )

    def init_column_panel(panel: pa.Table, blocks: pa.Table) -> pa.Table:
        links = links_of(panel)
        image = _sum_row_panel_blocks(links, blocks, config.dtype)
        if config.skewed_columns:
            squared_norms = (image**2).sum(axis=1, dtype=np.float64) + tiny
            image *= (importance_weights(squared_norms) / np.sqrt(squared_norms))[
                :, None
            ]
        return _build_state_row(panel, links, blocks, image, np.zeros(0), empty_sums)

    def build_wave_blocks(wave: range) -> DataFrame:
        return _map_panels(
            matrix.rows_in(wave).drop("keys"), sketch_row_panel, BLOCK_SCHEMA
        )

    return _materialize_state(
        matrix, config, matrix.column_panels, build_wave_blocks, init_column_panel
    )


def _advance(
    matrix: PanelMatrix,
    state: _IterationState,
    config: SolverConfig,
    params: _IterationParams,
) -> _IterationState:
    """Run one iteration: scatter the basis, gather the products, checkpoint the filtered image."""
    to_basis = params.to_basis.astype(config.dtype)
    channel_weights = params.mix
    mean = params.mean
    shift = params.shift
    momentum = params.momentum
    width = to_basis.shape[1]

    def scatter_basis(panel: pa.Table, wave: range) -> pa.Table:
        return _scatter_to_row_panels(
            panel, _read_panel_array(panel, "image") @ to_basis, wave
        )

    def multiply_row_panel(panel: pa.Table, blocks: pa.Table) -> pa.Table:
        links = links_of(panel)
        channel_products, product = _row_products(
            links, blocks, channel_weights, config.dtype
        )
        leading = channel_products[:, :, : config.count]
        channel_gram = (leading @ leading.mT).sum(axis=0, dtype=np.float64)
        sums = (
            _gram_matrix(product),
            product.sum(axis=0, dtype=np.float64),
            channel_gram,
        )
        return _scatter_to_column_panels(panel, links, channel_weights, product, *sums)

    def update_column_panel(panel: pa.Table, blocks: pa.Table) -> pa.Table:
        links = links_of(panel)
        basis = _read_panel_array(panel, "image") @ to_basis
        image = _sum_row_panel_blocks(links, blocks, config.dtype) - shift * basis
        if config.centre_over:
            image -= np.outer(links.key_totals, mean)
        if momentum:
            image -= _read_panel_array(panel, "basis") @ (momentum * to_basis)
        zero_sums = [
            np.zeros((width, width)),
            np.zeros(width),
            np.zeros((len(channel_weights), len(channel_weights))),
        ]
        return _build_state_row(panel, links, blocks, image, basis, zero_sums)

    def build_wave_blocks(wave: range) -> DataFrame:
        images = state.panels.select("panel", "links", "image")
        basis_blocks = _map_panels(
            images, partial(scatter_basis, wave=wave), BLOCK_SCHEMA
        )
        return matrix.meet(
            matrix.rows_in(wave).drop("keys"),
            basis_blocks,
            multiply_row_panel,
            BLOCK_SCHEMA,
        )

    return _materialize_state(
        matrix,
        config,
        state.panels.drop("sums"),
        build_wave_blocks,
        update_column_panel,
    )


def _next_iteration_params(
    state: _IterationState,
    config: SolverConfig,
    rotation: np.ndarray,
    channel_weights: np.ndarray,
) -> _IterationParams:
    """Orthonormalize the rotated image by Cholesky QR, which keeps the leading components first."""
    gram = rotation.T @ state.image_gram @ rotation
    scale = np.sqrt(np.diag(gram))
    cholesky_factor = np.linalg.cholesky(
        gram / np.outer(scale, scale) + 1e-13 * np.eye(len(gram))
    )
    to_basis = np.linalg.solve(cholesky_factor, (rotation / scale).T).T
    return _IterationParams(
        to_basis,
        channel_weights,
        state.image_totals @ to_basis / (config.centre_over or math.inf),
    )


def relative_change(
    config: SolverConfig, previous: np.ndarray, current: np.ndarray
) -> float:
    if len(previous) != len(current):
        return math.inf
    if config.pooled:
        return abs(1 - previous.sum() / current.sum())
    return float(np.abs(1 - previous / current).max())


def solve_leading_eigenpairs(
    matrix: PanelMatrix,
    config: SolverConfig,
    warm_start: EigenResult | None = None,
    seed: int = 0,
) -> EigenResult:
    """Iterate to convergence on a non-zero matrix, from scratch or from a wider ``warm_start``."""
    if warm_start is None:
        channel_weights = _optimal_channel_weights(matrix.moments)
        state = _random_sketch(matrix, config, channel_weights, seed)
        eigenvalues = np.zeros(0)
        rotation = descending_eigenpairs(state.image_gram)[1]
    else:
        channel_weights = warm_start.mix
        state = warm_start.state
        eigenvalues = warm_start.values
        rotation = warm_start.rotation[:, : config.width]
    params = _next_iteration_params(state, config, rotation, channel_weights)
    previous_change = 0.0

    for _ in range(MAX_ITERATIONS):
        previous_state = state
        state = _advance(matrix, state, config, params)
        if warm_start is None or previous_state is not warm_start.state:
            previous_state.folder.remove()
        mean_correction = np.outer(state.row_totals, state.row_totals) / (
            config.centre_over or math.inf
        )
        previous_eigenvalues, (eigenvalues, rotation) = (
            eigenvalues,
            descending_eigenpairs(state.row_gram - mean_correction),
        )
        channel_weights = _optimal_channel_weights(state.channel_gram)

        change = relative_change(
            config, previous_eigenvalues[: config.count], eigenvalues[: config.count]
        )
        eigenvalues_converged = (
            max(change, previous_change / SLOWDOWN_FACTOR) <= config.tolerance
        )
        if (
            eigenvalues_converged
            and np.abs(channel_weights - params.mix).max() <= MIX_TOLERANCE
        ):
            return EigenResult(
                eigenvalues[: config.count],
                channel_weights,
                params.mix,
                state,
                rotation,
            )
        previous_change = change if math.isfinite(change) else 0.0
        shift = float(eigenvalues[-1]) / 2
        params = replace(
            _next_iteration_params(state, config, rotation, channel_weights),
            shift=shift,
            momentum=shift * params.shift / 4,
        )
    raise RuntimeError(f"the eigenvalues still moved after {MAX_ITERATIONS} passes")
