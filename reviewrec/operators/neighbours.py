"""Nearest-neighbour search over users, by Pearson correlation across vector coordinates."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col, pmod, xxhash64

from reviewrec.functions.arrays import from_packed
from reviewrec.functions.expressions import clamp
from reviewrec.functions.vectors import center_and_normalize, dot
from reviewrec.operators.cells import CellIndex, partition_into_cells, sample_by_id_hash
from reviewrec.operators.numbering import top_rows
from reviewrec.operators.points import Points, build_dense_points, vector_fingerprint
from reviewrec.operators.ratings import distinct_user_ids, filter_by_users
from reviewrec.operators.tiles import (
    MatchCriteria,
    SearchSide,
    find_top_k_matches,
    block_rows_for,
)
from reviewrec.runtime import (
    prepare_lookup,
    prepare_lookup_with_metrics,
    checkpoint_to_parquet,
    spilled,
    wave_count,
)

DEFAULT_NEIGHBOURS = 30
NEAR_IDENTICAL_THRESHOLD = 0.999
DEFAULT_RECALL = 0.96
CALIBRATION_QUERIES = 512

# Filtering a candidate pair costs about as much as this many extra vector dimensions.
PAIR_OVERHEAD = 32
# A symmetric search over more points than this first probes this fraction of the cells to set each
# query's score threshold.
SCOUTING_POINTS = 1 << 17
INITIAL_PROBE_FRACTION = 1 / 16


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning settings for a search. They do not affect the result of an exact search.

    Building the cell index takes several passes over all points, which is not worthwhile for a few
    queries. A search that needs at most ``undivided_work`` multiplications per point therefore runs
    as a single brute-force pass. That limit is independent of the number of points.
    """

    cell_rows: int = 8192
    block_rows: int | None = None
    undivided_work: int = 4_000_000

    def block_rows_for(self, points: Points) -> int:
        return self.block_rows or block_rows_for(points.width)

    def is_small(self, points: Points) -> bool:
        return points.wanted * (points.width + PAIR_OVERHEAD) <= self.undivided_work


EXACT_SEARCH = SearchConfig()
# Cells start small; the cell count grows no faster than the square root of the point count.
APPROXIMATE_SEARCH = SearchConfig(cell_rows=32)


def add_user_similarity(vectors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``similarity`` to given (user_id, neighbour_id) pairs; null if a vector is constant.

    The join shuffles one vector per pair, so large inputs are scored in batches.
    """

    def score_pairs(
        batch: DataFrame, user_df: DataFrame, neighbour_df: DataFrame
    ) -> DataFrame:
        return (
            batch.join(user_df.toDF("user_id", "ours"), "user_id")
            .join(neighbour_df.toDF("neighbour_id", "theirs"), "neighbour_id")
            .select(
                *batch.columns,
                clamp(dot("ours", "theirs"), -1.0, 1.0).alias("similarity"),
            )
        )

    with spilled(pairs, "pairs") as spilled_pairs:
        user_ids = distinct_user_ids(
            spilled_pairs.selectExpr("stack(2, user_id, neighbour_id) AS user_id")
        )
        lookup, metrics = prepare_lookup_with_metrics(
            filter_by_users(vectors, user_ids).select(
                "user_id", center_and_normalize("features").alias("direction")
            ),
            width=F.max(array_size("direction")),
        )
        num_batches = wave_count(
            pairs.sparkSession, spilled_pairs.count() * 8 * (metrics["width"] or 0)
        )
        conditions = [
            pmod(xxhash64("user_id"), num_batches) == i for i in range(num_batches)
        ]
        batches = [
            score_pairs(spilled_pairs.filter(cond), lookup.filter(cond), lookup)
            for cond in conditions
        ]
        return reduce(
            DataFrame.union,
            [checkpoint_to_parquet(batch, "similarities")[0] for batch in batches],
        )


def _drop_excess_duplicates(members: SearchSide, rule: MatchCriteria) -> SearchSide:
    """Keep the k + 1 lowest ids per distinct vector. Ties break on id, so the rest never match."""
    keyed = members.rows.select("id", vector_fingerprint().alias("direction"))
    retained = top_rows(keyed, ["direction"], ["id"], rule.k + 1)
    excess_ids = prepare_lookup(
        members.rows.select("id").join(retained, "id", "left_anti")
    )
    return SearchSide.of(members.rows.join(excess_ids, "id", "left_anti"))


def _calibrate_probe_count(
    points: Points, index: CellIndex, rule: MatchCriteria, recall: float
) -> int:
    """Estimate how many nearest cells to probe for ``recall``, using exact search on a sample."""
    spark = points.rows.sparkSession
    sample = sample_by_id_hash(
        index.queries.rows, points.wanted, CALIBRATION_QUERIES
    ).toArrow()
    ground_truth = find_top_k_matches(
        SearchSide.undivided(spark.createDataFrame(sample), len(sample)),
        SearchSide.undivided(index.members.rows, sum(index.members.sizes.values())),
        rule,
    )
    assignments = index.members.rows.select(col("id").alias("match_id"), "cell")
    # Safe to broadcast and collect: at most k rows for each of a fixed number of sampled queries.
    matches = (
        assignments.join(broadcast(ground_truth), "match_id")
        .select("id", "cell")
        .toArrow()
    )
    if not len(matches):
        return len(index.radii)
    query_idx = pc.index_in(matches["id"], sample["id"].combine_chunks()).to_numpy()
    match_cells = matches["cell"].to_numpy()
    cell_ranks = []
    for i, vector in enumerate(from_packed(sample["vector"])):
        sims = index.centres.value @ vector
        cell_ranks.extend((sims >= sims[match_cells[query_idx == i], None]).sum(axis=1))
    return int(np.quantile(cell_ranks, recall, method="higher"))


def find_nearest_neighbours(
    points: Points,
    n: int = DEFAULT_NEIGHBOURS,
    below: float | None = None,
    skip: int = 0,
    recall: float | None = None,
    search: SearchConfig = EXACT_SEARCH,
    last_use: bool = False,
) -> DataFrame:
    """Return (user_id, rank, neighbour_id, similarity) for the points flagged ``wanted``.

    Among the other points with a similarity under ``below``, skip the top ``skip`` and return the
    next ``n``. The result is exact unless a target ``recall`` is given. If ``last_use`` is set, the
    files backing ``points`` are deleted as soon as the search has its own copy.
    """
    rule = MatchCriteria(
        n + skip, search.block_rows_for(points), below, width=points.width
    )
    if not points.wanted or recall is None and search.is_small(points):
        matches = find_top_k_matches(
            SearchSide.undivided(
                points.rows.filter("wanted").drop("wanted"), points.wanted
            ),
            SearchSide.undivided(points.rows.drop("wanted"), points.count),
            rule,
        )
    else:
        index = partition_into_cells(points, search.cell_rows)
        if last_use:
            points.files.remove()
        index = replace(index, members=_drop_excess_duplicates(index.members, rule))
        num_probes = (
            None
            if recall is None
            else _calibrate_probe_count(points, index, rule, recall)
        )
        symmetric = recall is None and points.wanted == points.count
        probe_cells = index.within_reach(num_probes)
        initial_cells = None
        if symmetric and points.count > SCOUTING_POINTS:
            initial_cells = index.within_reach(
                math.ceil(INITIAL_PROBE_FRACTION * len(index.radii))
            )
        matches = find_top_k_matches(
            index.queries,
            index.members,
            rule,
            probe_cells,
            symmetric=symmetric,
            scouted_cells=initial_cells,
        )
        index.folder.remove()
    return matches.filter(col("rank") > skip).select(
        col("id").alias("user_id"),
        (col("rank") - skip).alias("rank"),
        col("match_id").alias("neighbour_id"),
        clamp(col("score"), -1.0, 1.0).alias("similarity"),
    )


def find_profile_neighbours(
    vectors: DataFrame, targets: DataFrame | None = None, n: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Find each target's ``n`` nearest neighbours, including perfect and negative correlations."""
    return find_nearest_neighbours(
        build_dense_points(vectors, targets), n, last_use=True
    )


def find_latent_neighbours(
    vectors: DataFrame,
    targets: DataFrame | None = None,
    n: int = DEFAULT_NEIGHBOURS,
    below: float = NEAR_IDENTICAL_THRESHOLD,
    skip: int = 1,
) -> DataFrame:
    """Find latent-factor neighbours, excluding near-duplicates and the best remaining match."""
    return find_nearest_neighbours(
        build_dense_points(vectors, targets), n, below, skip, last_use=True
    )


def find_approximate_neighbours(
    vectors: DataFrame,
    n: int = DEFAULT_NEIGHBOURS,
    below: float | None = None,
    recall: float = DEFAULT_RECALL,
    search: SearchConfig = APPROXIMATE_SEARCH,
) -> DataFrame:
    """Find each user's ``n`` nearest neighbours at about ``recall``, with exact similarities.

    Regardless of input size, each query probes only its nearest cells. The probe count is
    calibrated by an exact search for a sample of users, so recall does not depend on how well the
    data clusters.
    """
    return find_nearest_neighbours(
        build_dense_points(vectors), n, below, recall=recall, search=search
    )
