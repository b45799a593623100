"""Partitioning of the unit sphere into cells, with similarity bounds for pruning them per query.

The centroids are fitted on a bounded sample and affect only performance: every point is assigned
to its nearest centroid, and the bounds hold for any set of centroids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, count_if, lit, pmod, xxhash64

from reviewrec.folders import ScratchPath
from reviewrec.functions.arrays import CHUNK_ELEMENTS, from_packed, sparse_product
from reviewrec.operators.points import Points
from reviewrec.operators.tiles import SearchSide
from reviewrec.runtime import checkpoint_to_parquet

SAMPLE_BYTES = 48 << 20
SAMPLE_PER_CELL = 128
KMEANS_ITERATIONS = 8
KMEANS_WORK_BUDGET = 2e11

# Bounds are loosened by this much to allow for floating-point error.
BOUND_TOLERANCE = 1e-6


def _iter_centroid_similarities(
    vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    chunk_size = max(1, CHUNK_ELEMENTS // len(centroids))
    for start in range(0, len(vectors), chunk_size):
        yield slice(start, start + chunk_size), vectors[
            start : start + chunk_size
        ] @ centroids.T


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            sims.argmax(axis=1)
            for _, sims in _iter_centroid_similarities(vectors, centroids)
        ]
    )


def sample_by_id_hash(df: DataFrame, num_rows: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` of ``num_rows`` rows by id hash, capped at twice that size."""
    in_sample = pmod(xxhash64("id", lit("sample")), num_rows) < sample_size
    return df.filter(in_sample).orderBy("id").limit(2 * sample_size)


def _order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order centroids by recursive bisection on the principal axis, so adjacent ones are close."""
    if len(centroids) <= 2:
        return centroids
    projection = np.linalg.svd(centroids - centroids.mean(axis=0), full_matrices=False)[
        0
    ][:, 0]
    halves = np.array_split(centroids[np.argsort(projection)], 2)
    return np.concatenate([_order_by_locality(half) for half in halves])


def _fit_centroids(points: Points, cell_rows: int) -> np.ndarray:
    """Run spherical k-means on a sample, deduplicated so that equal vectors seed one centroid."""
    max_rows = max(2, SAMPLE_BYTES // (8 * points.width))
    num_cells = min(
        math.ceil(points.count / cell_rows), 4 * math.isqrt(points.count), max_rows // 2
    )
    sample_df = sample_by_id_hash(
        points.rows, points.count, min(max_rows, SAMPLE_PER_CELL * num_cells)
    )
    sample = from_packed(sample_df.select("vector").toArrow()["vector"])
    sample = sample[np.unique(sample.round(4) + 0.0, axis=0, return_index=True)[1]]
    centroids = np.random.default_rng(0).permutation(sample)[:num_cells]
    sample_idx = np.arange(len(sample))
    ones = np.ones(len(sample))
    for _ in range(
        min(KMEANS_ITERATIONS, int(KMEANS_WORK_BUDGET / (sample.size * len(centroids))))
    ):
        sums = sparse_product(
            _find_nearest_centroids(sample, centroids),
            sample_idx,
            ones,
            sample,
            len(centroids),
        )
        norms = np.linalg.norm(sums, axis=1)
        is_nonzero = norms > BOUND_TOLERANCE
        centroids[is_nonzero] = sums[is_nonzero] / norms[is_nonzero, None]
    return _order_by_locality(centroids)


def _similarity_upper_bounds(
    sims: np.ndarray, query_cells: np.ndarray, centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's similarity to any member of each cell.

    A member lies within the cell's radius of its centroid, and beyond the hyperplane separating
    that cell from the query's cell. Each gives a lower bound on the angle between query and member.
    """
    radius_bound = np.maximum(np.arccos(np.clip(sims, -1.0, 1.0)) - radii, 0.0)
    centroid_dist = (
        np.sqrt(np.maximum(2 - 2 * centroids[query_cells] @ centroids.T, 0.0))
        + BOUND_TOLERANCE
    )
    plane_dist = (
        np.maximum(sims[np.arange(len(sims)), query_cells, None] - sims, 0.0)
        / centroid_dist
    )
    return (
        np.cos(np.maximum(radius_bound, np.arcsin(np.minimum(plane_dist, 1.0))))
        + BOUND_TOLERANCE
    )


@dataclass(frozen=True)
class CellIndex:
    """Points indexed by cell: ``members`` has all of them, ``queries`` those flagged ``wanted``."""

    members: SearchSide
    queries: SearchSide
    centres: Broadcast
    radii: np.ndarray
    folder: ScratchPath

    def within_reach(self, num_probes: int | None = None) -> Column:
        """Return the cells other than ``cell`` where ``vector`` could score at least ``floor``.

        With ``num_probes``, only that many nearest cells are considered, so matches may be missed.
        """
        centroids_bc, radii = self.centres, self.radii

        @arrow_udf("array<int>")
        def find_probe_cells(
            vectors: pa.Array, cells: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            query_cells = cells.to_numpy()
            min_scores = thresholds.to_numpy()
            counts, cell_ids = [np.zeros(1, np.int64)], []
            for rows, sims in _iter_centroid_similarities(
                from_packed(vectors), centroids_bc.value
            ):
                probe_mask = (
                    _similarity_upper_bounds(
                        sims, query_cells[rows], centroids_bc.value, radii
                    )
                    >= min_scores[rows, None]
                )
                probe_mask[np.arange(len(sims)), query_cells[rows]] = False
                if num_probes is not None:
                    probe_mask &= (
                        sims
                        >= np.partition(sims, -num_probes, axis=1)[:, -num_probes, None]
                    )
                counts.append(probe_mask.sum(axis=1))
                cell_ids.append(np.nonzero(probe_mask)[1])
            offsets = np.concatenate(counts).cumsum().astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(cell_ids).astype(np.int32)
            )

        return find_probe_cells("vector", "cell", "floor")


def partition_into_cells(points: Points, cell_rows: int) -> CellIndex:
    """Partition a non-empty point set into cells of about ``cell_rows``, larger for huge inputs."""
    centroids_bc = points.rows.sparkSession.sparkContext.broadcast(
        _fit_centroids(points, cell_rows)
    )

    @arrow_udf("struct<cell: int, near: double>")
    def assign_cell(packed: pa.Array) -> pa.Array:
        vectors = from_packed(packed)
        cells = _find_nearest_centroids(vectors, centroids_bc.value)
        sims = np.einsum("ij,ij->i", vectors, centroids_bc.value[cells])
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), sims], ["cell", "near"]
        )

    assigned = points.rows.withColumn("place", assign_cell("vector"))
    assigned, path = checkpoint_to_parquet(
        assigned.select(*points.rows.columns, "place.*"), "cells"
    )
    cell_stats = assigned.groupBy("cell").agg(
        count("*"), count_if("wanted"), F.min("near")
    )
    member_counts = {}
    query_counts = {}
    radii = np.zeros(len(centroids_bc.value))
    for cell, num_members, num_queries, min_sim in cell_stats.collect():
        member_counts[cell], query_counts[cell], radii[cell] = (
            num_members,
            num_queries,
            np.arccos(np.clip(min_sim, -1, 1)),
        )
    return CellIndex(
        SearchSide(assigned.drop("near", "wanted"), member_counts),
        SearchSide(assigned.filter("wanted").drop("near", "wanted"), query_counts),
        centroids_bc,
        radii,
        path,
    )
