"""Test the recall and cost of the approximate nearest neighbour jobs."""

import logging

import numpy as np
import pandas as pd
import pytest

from reviewrec.operators import tiles
from reviewrec.operators.ratings import is_train_pair
from reviewrec.plans import similarity
from reviewrec.sources.tables import Tables
from tests import brute_force
from tests.comparison import query_pandas


def test_approximate_factor_neighbours_meet_overall_and_top_1_recall(spark, data_dir):
    factors = query_pandas(data_dir, "FROM stored_factors").set_index("user_id")
    actual = similarity.approx_latent_neighbours(spark, data_dir).toPandas()
    assert brute_force.neighbour_recall(actual, factors, below=0.999) >= 0.93
    nearest_pairs = {
        (u, other)
        for u, _, other, _ in brute_force.neighbours(factors, n=1, below=0.999)
    }
    assert len(
        nearest_pairs & set(zip(actual.user_id, actual.neighbour_id))
    ) >= 0.93 * len(nearest_pairs)


@pytest.mark.parametrize(
    ("job", "vectors", "below"),
    [
        (similarity.approx_latent_neighbours, Tables.factors, 0.999),
        (similarity.approx_profile_neighbours, similarity.profile_vectors, np.inf),
    ],
    ids=["factors", "profiles"],
)
def test_approximate_jobs_score_under_half_of_all_pairs(
    spark, large_dir, caplog, job, vectors, below
):
    with caplog.at_level(logging.DEBUG, tiles.log.name):
        actual = job(spark, large_dir).toArrow().to_pandas()
    scored_pair_count = sum(
        record.args[0] for record in caplog.records if record.name == tiles.log.name
    )
    users = vectors(Tables(spark, large_dir)).toArrow().to_pandas()
    recall = brute_force.neighbour_recall(
        actual, pd.DataFrame(np.stack(users.features), users.user_id), below
    )
    assert recall >= 0.9 and 0 < scored_pair_count < len(users) ** 2 / 2
