"""Test matrix factorisation jobs against a reference solver and their persisted factors."""

import numpy as np
import pandas as pd
import pytest
from reviewrec.plans import factorisation as jobs
from reviewrec.plans import ingestion_sql, preparation_sql
from tests import brute_force
from tests.brute_force import PAIR
from tests.comparison import JobRuns, assert_same_rows, query_pandas


@pytest.fixture(scope="module")
def runs(spark, data_dir, tmp_path_factory):
    return JobRuns(
        spark,
        data_dir,
        tmp_path_factory.mktemp("factorisation"),
        jobs.als_parameter_search,
        jobs.rating_bias_baseline,
        jobs.als_fold_in_users,
        jobs.als_catalogue_top_items,
        jobs.als_export_predictions,
        jobs.als_train_from_export,
        jobs.als_refresh_stored_scores,
        jobs.recommend_by_als,
        jobs.als_holdout_rmse,
        jobs.als_factors,
    )


def group_factors_by_kind(factors: pd.DataFrame) -> dict[str, dict]:
    return {
        kind: {key: vector.astype(float) for key, vector in zip(rows.id, rows.factors)}
        for kind, rows in factors.groupby("kind")
    }


def assert_good_fit(factors: pd.DataFrame, train: pd.DataFrame) -> None:
    counts = [
        (k, *c)
        for k in ("user", "item")
        for c in train[f"{k}_id"].value_counts().items()
    ]
    assert_same_rows(factors[["kind", "id", "pairs"]], counts)
    assert (
        np.stack(factors.factors).shape[1] == 20
        and np.stack(factors.factors).min() >= 0
    )
    reference_loss = brute_force.als_objective(brute_force.als_vectors(train), train)
    assert (
        brute_force.als_objective(group_factors_by_kind(factors), train)
        <= 1.01 * reference_loss
    )


def test_als_fit_matches_reference_solver(runs):
    train, _ = brute_force.train_and_warm_heldout(runs.folder)
    assert_good_fit(runs.result(jobs.als_factors), train)


def test_holdout_rmse_matches_reference_solver(runs):
    train, warm = brute_force.train_and_warm_heldout(runs.folder)
    (metrics,) = runs.result(jobs.als_holdout_rmse).itertuples(index=False)
    heldout_count = len(brute_force.split_pairs(runs.folder)) - len(train)
    assert metrics[:3] == (len(train), heldout_count, len(warm))
    reference_rmse = brute_force.als_rmse(brute_force.als_vectors(train), warm)
    assert metrics.rmse == pytest.approx(reference_rmse, rel=0.05)
    baseline_rmse = np.sqrt(((warm.rating - train.rating.mean()) ** 2).mean())
    assert metrics.constant_rmse == pytest.approx(baseline_rmse)


def test_predictions_round_trip_through_id_encoding_and_csv(runs):
    _, warm = brute_force.train_and_warm_heldout(runs.folder)
    id_to_idx = (
        query_pandas(runs.folder, preparation_sql.ID_DICTIONARIES)
        .set_index(["kind", "id"])
        .idx
    )
    vectors = group_factors_by_kind(runs.stored(jobs.als_export_predictions, "vectors"))
    expected = warm[PAIR].assign(
        user_idx=warm.user_id.map(id_to_idx["user"]),
        item_idx=warm.item_id.map(id_to_idx["item"]),
        rating=warm.rating,
        score=brute_force.als_scores(vectors, warm),
    )
    assert_same_rows(runs.result(jobs.als_export_predictions), expected)
    files = list(
        (runs.root / "als_export_predictions/encoded_predictions").glob("*/csv/*.csv")
    )
    assert {file.read_text().splitlines()[0] for file in files} == {
        "user,item,prediction"
    }


def test_train_from_export_accounts_for_every_record(runs):
    train, warm = brute_force.train_and_warm_heldout(runs.folder)
    actual = runs.result(jobs.als_train_from_export)
    exported = query_pandas(runs.folder, preparation_sql.ENCODED_RATINGS)
    assert_same_rows(actual[["user_idx", "item_idx", "rating"]], exported)
    assert (actual.rating.isna() == (actual.status == "unrated")).all()
    assert (actual.score.isna() == actual.status.isin(["unrated", "cold"])).all()

    factors = runs.stored(jobs.als_train_from_export, "vectors")
    assert_good_fit(factors, train)
    for status, pairs in (("train", train), ("warm", warm)):
        expected = pairs[PAIR].assign(
            score=brute_force.als_scores(group_factors_by_kind(factors), pairs)
        )
        assert_same_rows(actual[actual.status == status][expected.columns], expected)
    assert_same_rows(runs.stored(jobs.als_train_from_export, "scores"), expected)
    expected_metrics = (
        len(warm),
        brute_force.als_rmse(group_factors_by_kind(factors), warm),
    )
    assert_same_rows(
        runs.stored(jobs.als_train_from_export, "holdout_error"), [expected_metrics]
    )


def test_ranks_all_warm_heldout_items_for_requesting_users(runs):
    _, warm = brute_force.train_and_warm_heldout(runs.folder)
    candidates = warm[warm.user_id.isin(brute_force.requesters(runs.folder))]
    scores = brute_force.als_scores(
        group_factors_by_kind(runs.stored(jobs.recommend_by_als, "vectors")), candidates
    )
    expected = brute_force.rank_top_n(
        list(zip(candidates.user_id, candidates.item_id, 20 * scores)), len(candidates)
    )
    actual = runs.result(jobs.recommend_by_als)
    assert_same_rows(actual[["user_id", "rank", "item_id", "confidence"]], expected)


def test_catalogue_recommendations_are_top_unseen_items(runs):
    vectors = group_factors_by_kind(
        runs.stored(jobs.als_catalogue_top_items, "vectors")
    )
    user_factors, item_factors = (
        pd.DataFrame(vectors[kind]) for kind in ("user", "item")
    )
    seen_items = (
        brute_force.scored_reviews(runs.folder).groupby("user_id").item_id.agg(set)
    )
    recs = runs.result(jobs.als_catalogue_top_items).sort_values("rank")
    recs = {user: rows for user, rows in recs.groupby("user_id")}
    for user, confidences in (20 * user_factors.T @ item_factors).iterrows():
        unseen_scores = confidences[~confidences.index.isin(seen_items[user])]
        if len(unseen_scores):
            user_recs = recs.pop(user)
            assert list(user_recs["rank"]) == list(
                range(1, min(30, len(unseen_scores)) + 1)
            )
            assert user_recs.item_id.is_unique
            np.testing.assert_allclose(
                user_recs.confidence, unseen_scores[user_recs.item_id], atol=1e-5
            )
            np.testing.assert_allclose(
                user_recs.confidence, unseen_scores.nlargest(30), atol=1e-5
            )
    assert not recs


def test_refresh_preserves_scores_of_cold_start_pairs(runs):
    vectors = group_factors_by_kind(
        runs.stored(jobs.als_refresh_stored_scores, "vectors")
    )
    stored_scores = query_pandas(runs.folder, "SELECT * FROM stored_scores")
    expected = stored_scores.groupby(PAIR, as_index=False).agg(
        old_score=("score", "mean")
    )
    is_warm = expected.user_id.isin(vectors["user"]) & expected.item_id.isin(
        vectors["item"]
    )
    expected = expected.assign(refreshed=is_warm, score=expected.old_score)
    expected.loc[is_warm, "score"] = brute_force.als_scores(vectors, expected[is_warm])
    assert is_warm.any() and not is_warm.all()
    assert_same_rows(runs.result(jobs.als_refresh_stored_scores), expected)


def test_fold_in_solves_least_squares_for_new_users(runs):
    train, _ = brute_force.train_and_warm_heldout(runs.folder)
    vectors = group_factors_by_kind(runs.stored(jobs.als_fold_in_users, "vectors"))
    records = query_pandas(runs.folder, ingestion_sql.ACCEPTED_RECORDS).dropna(
        subset=[*PAIR, "rating"]
    )
    records = records[
        ~records.user_id.isin(train.user_id) & records.item_id.isin(train.item_id)
    ]
    expected = []
    for user, user_ratings in (
        records.groupby(PAIR, as_index=False).rating.mean().groupby("user_id")
    ):
        item_factors = np.array(
            [vectors["item"][item] for item in user_ratings.item_id]
        )
        user_factors = brute_force.nonnegative_ridge(
            item_factors, user_ratings.rating.to_numpy(), 0.18
        )
        expected.append((user, len(user_ratings), user_factors.tolist()))
    assert expected
    assert_same_rows(runs.result(jobs.als_fold_in_users), expected, 1e-4)
    assert set(vectors["user"]) == {*train.user_id, *records.user_id}


def test_parameter_search_persists_best_model(runs):
    train, warm = brute_force.train_and_warm_heldout(runs.folder)
    trials = runs.result(jobs.als_parameter_search).sort_values(
        ["rank", "regularisation"]
    )
    assert len(trials) == 6 and set(trials.scored_pairs) == {len(warm)}
    assert all(
        rows.train_rmse.is_monotonic_increasing for _, rows in trials.groupby("rank")
    )
    (best_trial,) = trials[trials.best].itertuples()
    assert best_trial.heldout_rmse == trials.heldout_rmse.min()
    vectors = group_factors_by_kind(runs.stored(jobs.als_parameter_search, "vectors"))
    assert brute_force.als_rmse(vectors, warm) == pytest.approx(best_trial.heldout_rmse)
    assert brute_force.als_rmse(vectors, train) == pytest.approx(best_trial.train_rmse)
    for trial in trials.iloc[[0, -1]].itertuples():
        reference_vectors = brute_force.als_vectors(
            train, trial.rank, trial.regularisation
        )
        reference_rmses = [
            brute_force.als_rmse(reference_vectors, pairs) for pairs in (train, warm)
        ]
        assert [trial.train_rmse, trial.heldout_rmse] == pytest.approx(
            reference_rmses, rel=0.15
        )


def test_biases_solve_normal_equations(runs):
    pairs = brute_force.split_pairs(runs.folder)
    design = pd.concat(
        {k: pd.get_dummies(pairs[f"{k}_id"]) for k in ("user", "item")}, axis=1
    )
    matrix = design.to_numpy(float)
    mean = pairs.rating.mean()
    normal_matrix = matrix.T @ matrix + 0.18 * np.diag(matrix.sum(axis=0))
    expected = mean + np.linalg.solve(normal_matrix, matrix.T @ (pairs.rating - mean))
    actual = runs.result(jobs.rating_bias_baseline).set_index(["kind", "id"])
    assert len(actual) == len(expected)
    np.testing.assert_array_equal(actual.pairs[design.columns], matrix.sum(axis=0))
    np.testing.assert_allclose(
        actual.level[design.columns], expected, rtol=0, atol=1e-3
    )
