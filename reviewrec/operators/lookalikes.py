"""Near-duplicate detection: pairs and groups of accounts with near-identical vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, explode, greatest, least, lit

from reviewrec.functions.expressions import SCORE_SCALE
from reviewrec.functions.scoring import ScoredPairs, find_pairs_above_threshold
from reviewrec.operators.cells import partition_into_cells
from reviewrec.operators.components import connected_components, update_component_labels
from reviewrec.operators.neighbours import NEAR_IDENTICAL_THRESHOLD, SearchConfig
from reviewrec.operators.points import Points, build_dense_points, vector_fingerprint
from reviewrec.operators.tiles import SearchSide, Tiling, build_match_table
from reviewrec.runtime import materialize_and_count, prepare_lookup, materialize

# Small blocks bound the output of a tile in which every pair matches.
NEAR_IDENTICAL_SEARCH = SearchConfig(
    cell_rows=1024, block_rows=2048, undivided_work=500_000
)


def _search(
    points: Points, threshold: float, search: SearchConfig, tile_fn: Callable
) -> DataFrame:
    """Apply ``tile_fn`` to tiles covering each similar pair: twice in a cell, once across cells."""
    if search.is_small(points):
        members = SearchSide.undivided(points.rows.drop("wanted"), points.count)
        queries = SearchSide(
            members.rows.withColumn("home", col("cell")), members.sizes
        )
    else:
        index = partition_into_cells(points, search.cell_rows)
        members = index.members
        routed = materialize(
            members.rows.withColumn("floor", lit(threshold)).select(
                "id",
                "vector",
                col("cell").alias("home"),
                index.within_reach().alias("reach"),
            )
        )
        probes = array_append(
            F.filter("reach", lambda cell: cell > col("home")), col("home")
        )
        queries = SearchSide.of(
            routed.withColumn("cell", explode(probes)).drop("reach")
        )
    return Tiling(queries, members, search.block_rows_for(points)).apply(tile_fn)


def _iter_similar_pairs(
    queries: pa.Table, members: pa.Table, threshold: float
) -> Iterator[ScoredPairs]:
    for rows, columns, scores in find_pairs_above_threshold(
        queries, members, lambda *_: threshold
    ):
        is_similar = scores >= threshold - 0.5 / SCORE_SCALE
        yield rows[is_similar], columns[is_similar], scores[is_similar]


def find_near_identical_pairs(
    vectors: DataFrame,
    threshold: float = NEAR_IDENTICAL_THRESHOLD,
    search: SearchConfig = NEAR_IDENTICAL_SEARCH,
) -> DataFrame:
    """Return (user_id, other_id, similarity) for every unordered pair at or above ``threshold``.

    A group of n duplicates has n(n-1)/2 pairs; for large groups, use `find_near_identical_groups`.
    """

    def find_tile_pairs(queries: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("id")
        next_idx = np.searchsorted(
            members["id"].to_numpy(), queries["id"].to_numpy(), "right"
        )
        min_column = next_idx * (
            queries["home"].to_numpy() == queries["cell"].to_numpy()
        )
        matches = []
        for rows, columns, scores in _iter_similar_pairs(queries, members, threshold):
            is_new = columns >= min_column[rows]
            matches.append((rows[is_new], columns[is_new], scores[is_new]))
        return build_match_table(queries, members, matches)

    return _search(
        build_dense_points(vectors), threshold, search, find_tile_pairs
    ).select(
        least("id", "match_id").alias("user_id"),
        greatest("id", "match_id").alias("other_id"),
        least("score", lit(1.0)).alias("similarity"),
    )


def _deduplicate_points(points: Points) -> tuple[Points, DataFrame]:
    """Return one point per distinct direction, and an edge from each duplicate to that point."""
    keyed = materialize(points.rows.withColumn("direction", vector_fingerprint()))
    canonical_ids = prepare_lookup(
        keyed.groupBy("direction").agg(F.min("id").alias("first"))
    )
    joined = keyed.join(canonical_ids, "direction")
    is_canonical = col("id") == col("first")
    deduped, count = materialize_and_count(
        joined.filter(is_canonical).select(points.rows.columns)
    )
    duplicate_edges = joined.filter(~is_canonical).select("id", "first")
    return replace(points, rows=deduped, count=count, wanted=count), duplicate_edges


def find_near_identical_groups(
    vectors: DataFrame,
    threshold: float = NEAR_IDENTICAL_THRESHOLD,
    search: SearchConfig = NEAR_IDENTICAL_SEARCH,
) -> DataFrame:
    """Return (user_id, group_id, group_size) for connected components of near-identical users.

    The pairs themselves are never materialized: each tile emits at most one edge per point.
    """

    def build_spanning_forest(queries: pa.Table, members: pa.Table) -> pa.Table:
        labels = np.arange(len(members) + len(queries))
        for rows, columns, _ in _iter_similar_pairs(queries, members, threshold):
            labels = update_component_labels(labels, len(members) + rows, columns)
        ids = pa.table(
            {"id": pa.chunked_array(members["id"].chunks + queries["id"].chunks)}
        )
        non_roots = np.flatnonzero(labels != np.arange(len(labels)))
        return build_match_table(
            ids, ids, [(non_roots, labels[non_roots], np.ones(len(non_roots)))]
        )

    points = build_dense_points(vectors)
    duplicate_edges = None
    if not search.is_small(points):
        points, duplicate_edges = _deduplicate_points(points)
    edges = (
        _search(points, threshold, search, build_spanning_forest)
        .select("id", "match_id")
        .filter("id != match_id")
    )
    labels = connected_components(
        edges if duplicate_edges is None else edges.union(duplicate_edges)
    )
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = labels.join(prepare_lookup(groups), "label")
    return grouped.select(col("node").alias("user_id"), "group_id", "group_size")
