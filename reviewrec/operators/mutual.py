"""Mutual probes for symmetric search, which score a pair once and use the result for both points.

If the one-way probes between two cells would cost more than their cross product, all members of the
lower-numbered cell probe the higher-numbered one and the reverse probes are dropped. Two cells thus
never cost more than one score per pair, and less when the similarity bounds prune probes.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from reviewrec.functions.expressions import SCORE_SCALE, typed_literal
from reviewrec.functions.scoring import ScoredPairs, concat_pairs, rank_within_runs
from reviewrec.runtime import prepare_lookup


def plan_mutual_probes(routed: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
    """Return one row per point, with its ``mutual`` and one-way (``further``) cells to probe.

    ``routed`` has each point's own ``cell``, the ``further`` cells that it must search, and whether
    it is a member of its cell (``held``). ``sizes`` is the member count per cell. Only members take
    part in mutual probes.
    """
    counts = typed_literal(
        [sizes.get(cell, 0) for cell in range(max(sizes) + 1)], "array<bigint>"
    )

    def cell_size(cell_col: str) -> Column:
        return zeroifnull(get(counts, col(cell_col)))

    cell_pair = least("cell", "other").alias("low"), greatest("cell", "other").alias(
        "high"
    )
    is_probe_side = col("cell") < col("other")
    partners = (
        routed.filter("held")
        .select("cell", explode("further").alias("other"))
        .groupBy(*cell_pair)
        .agg(F.sum(cell_size("other")).alias("work"))
        .filter(col("work") > cell_size("low") * cell_size("high"))
        .selectExpr("stack(2, low, high, high, low) AS (cell, other)")
        .groupBy("cell", lit(True).alias("held"))
        .agg(
            collect_list("other").alias("partners"),
            collect_list(when(is_probe_side, col("other"))).alias("hosts"),
        )
    )
    mutual = coalesce("hosts", array()).alias("mutual")
    one_way = array_except("further", coalesce("partners", array())).alias("further")
    passthrough_cols = routed.drop("further", "held").columns
    return routed.join(prepare_lookup(partners), ["cell", "held"], "left").select(
        *passthrough_cols, mutual, one_way
    )


class ReverseTopK:
    """Tracks the top ``k`` queries that score below ``upper_bound`` for each member of a tile.

    ``floors`` holds each member's minimum qualifying score, which rises as better queries are
    found. Ties are broken by ascending ``id_order``.
    """

    def __init__(
        self, min_scores: np.ndarray, id_order: np.ndarray, k: int, upper_bound: float
    ):
        self.floors = min_scores - 1 / SCORE_SCALE
        self._id_order = id_order
        self._k = k
        self._ceiling = upper_bound
        self._found: list[ScoredPairs] = []

    def add(
        self, query_idx: np.ndarray, member_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        in_range = (scores < self._ceiling) & (scores >= self.floors[member_idx])
        self._found.append(
            (member_idx[in_range], query_idx[in_range], scores[in_range])
        )
        if sum(len(batch[0]) for batch in self._found) > 2 * self._k * len(self.floors):
            self._found = [self.pairs()]

    def pairs(self) -> ScoredPairs:
        """Return (member indices, query indices, scores), by member and then descending score."""
        member_idx, query_idx, scores = concat_pairs(self._found)
        order = np.lexsort(
            (self._id_order[query_idx], -np.rint(scores * SCORE_SCALE), member_idx)
        )
        ranks = rank_within_runs(member_idx[order])
        top_k = order[ranks <= self._k]
        kth = order[ranks == self._k]
        np.maximum.at(self.floors, member_idx[kth], scores[kth] - 1 / SCORE_SCALE)
        return member_idx[top_k], query_idx[top_k], scores[top_k]
