"""Test that large all-user nearest neighbour searches stay exact and shuffle few candidates."""

import numpy as np
import pytest

from reviewrec.operators import neighbours, points, tiles
from reviewrec.operators.neighbours import SearchConfig
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.test_search import (
    create_vectors_df,
    generate_clustered_vectors,
    assign_user_ids,
)


@pytest.fixture(autouse=True)
def scouting(monkeypatch):
    monkeypatch.setattr(neighbours, "SCOUTING_POINTS", 0, raising=False)


def test_candidate_count_is_bounded_with_many_cells(spark, monkeypatch):
    candidate_counts = []
    original_top_rows = tiles.top_rows

    def top_rows_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_top_rows(candidates_df, *args)

    monkeypatch.setattr(tiles, "top_rows", top_rows_spy)
    user_vectors = assign_user_ids(generate_clustered_vectors(1500, 16, 30.0))
    point_set = points.build_dense_points(create_vectors_df(spark, user_vectors))
    actual = neighbours.find_nearest_neighbours(
        point_set, n=5, search=SearchConfig(16, 200, undivided_work=0)
    )
    assert_same_rows(actual, brute_force.neighbours(user_vectors, n=5))
    assert sum(candidate_counts) < 2.5 * 5 * len(user_vectors)


@pytest.mark.parametrize("rule", [{"n": 3}, {"n": 40, "below": 0.5, "skip": 1}])
def test_lower_bound_pruning_preserves_order_of_ties_and_duplicates(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(tiles, "SWEEP_BLOCKS", 8)
    user_vectors = assign_user_ids(
        np.random.default_rng(7).integers(0, 2, (700, 7)).astype(float)
    )
    point_set = points.build_dense_points(create_vectors_df(spark, user_vectors))
    actual = neighbours.find_nearest_neighbours(
        point_set, search=SearchConfig(16, 64, undivided_work=0), **rule
    )
    assert_same_rows(actual, brute_force.neighbours(user_vectors, **rule))
