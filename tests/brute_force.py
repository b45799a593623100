"""Dense, single-node reference implementations of the models, used to validate the Spark jobs."""

import hashlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import regex

from tests.comparison import query_pandas

PAIR = ["user_id", "item_id"]
CHANNELS = ["rating", "polarity", "subjectivity"]


def sentiment(text: str | None, lexicon: dict[str, dict]) -> tuple[float, float]:
    tokens = regex.findall(r"[\p{L}\p{N}_']+", (text or "").lower())
    entries = [lexicon.get(token, {"kind": None}) for token in [None, None, *tokens]]
    word_scores = []
    for prev2, prev1, word in zip(entries, entries[1:], entries[2:]):
        if word["kind"] == "word":
            is_intensified = prev1["kind"] == "intensifier"
            intensity = prev1["intensity"] if is_intensified else 1
            negation = (
                -0.5 if (prev2 if is_intensified else prev1)["kind"] == "negator" else 1
            )
            polarity = max(-1, min(1, intensity * word["polarity"]))
            word_scores.append(
                (negation * polarity, max(0, min(1, intensity * word["subjectivity"])))
            )
    return tuple(np.mean(word_scores or [(0.0, 0.0)], axis=0))


def with_sentiment(reviews: pd.DataFrame, folder: str) -> pd.DataFrame:
    entries = query_pandas(folder, "FROM sentiment_lexicon").set_index("term")
    lexicon = entries.fillna(
        {"polarity": 0, "subjectivity": 0, "intensity": 1}
    ).to_dict("index")
    reviews[CHANNELS[1:]] = [sentiment(text, lexicon) for text in reviews.review_text]
    return reviews


@cache
def scored_reviews(folder: str) -> pd.DataFrame:
    return with_sentiment(
        query_pandas(folder, "FROM reviews ORDER BY review_id"), folder
    )


def is_train_pair(pairs: pd.DataFrame) -> pd.Series:
    keys = "0|" + pairs.user_id + "|" + pairs.item_id
    return keys.map(
        lambda key: int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 < 70
    )


@cache
def split_pairs(folder: str) -> pd.DataFrame:
    pairs = (
        query_pandas(folder, "FROM reviews")
        .groupby(PAIR)
        .rating.mean()
        .dropna()
        .reset_index()
    )
    return pairs.assign(split=np.where(is_train_pair(pairs), "train", "heldout"))


def train_and_warm_heldout(folder: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pairs = split_pairs(folder)
    train = pairs[pairs.split == "train"]
    heldout = pairs[pairs.split == "heldout"]
    return (
        train,
        heldout[
            heldout.user_id.isin(train.user_id) & heldout.item_id.isin(train.item_id)
        ],
    )


def requesters(folder: str) -> set[str]:
    return set(
        query_pandas(
            folder, "SELECT user_id FROM recommendation_requests"
        ).user_id.dropna()
    )


def tfidf_matrix(texts, n_train: int | None = None) -> tuple[list[str], np.ndarray]:
    """Fit TF-IDF on the first ``n_train`` texts; return the vocabulary and all texts' weights."""
    counts = [
        Counter(regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower()))
        for text in texts
    ]
    vocab = {term: i for i, term in enumerate(sorted(set().union(*counts[:n_train])))}
    matrix = np.zeros((len(counts), len(vocab)))
    for row, term_counts in enumerate(counts):
        for term in term_counts.keys() & vocab.keys():
            matrix[row, vocab[term]] = term_counts[term]
    train = matrix[:n_train]
    matrix *= np.log((1 + len(train)) / (1 + (train > 0).sum(axis=0))) + 1
    return list(vocab), matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300
    )


def standardized(matrix: np.ndarray) -> np.ndarray:
    std = matrix.std(axis=0)
    return (matrix - matrix.mean(axis=0)) / np.where(std > 1e-12, std, 1.0)


def principal_axes(
    matrix: np.ndarray, min_variance: float = 0.8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and axes (rows) needed to exceed ``min_variance``."""
    _, singular_values, axes = np.linalg.svd(standardized(matrix), full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = np.argmax(variance_ratios.cumsum() > min_variance) + 1
    top_loadings = axes[
        np.arange(n_components), np.abs(axes[:n_components]).round(9).argmax(axis=1)
    ]
    return (
        variance_ratios[:n_components],
        axes[:n_components] * np.sign(top_loadings)[:, None],
    )


def review_feature_matrix(reviews: pd.DataFrame) -> pd.DataFrame:
    """Return PCA components followed by the channels, indexed by review, user and item ID."""
    _, matrix = tfidf_matrix(reviews.summary)
    components = pd.DataFrame(matrix @ principal_axes(matrix)[1].T)
    return components.join(reviews[["review_id", *PAIR, *CHANNELS]]).set_index(
        ["review_id", *PAIR]
    )


@cache
def review_features(folder: str) -> pd.DataFrame:
    return review_feature_matrix(scored_reviews(folder))


def user_profiles(folder: str) -> pd.DataFrame:
    return review_features(folder).groupby(PAIR).mean().groupby("user_id").mean()


def correlations(vectors: pd.DataFrame) -> pd.DataFrame:
    valid = vectors.dropna()
    valid = valid[valid.max(axis=1) > valid.min(axis=1)].sort_index()
    return pd.DataFrame(np.corrcoef(valid), valid.index, valid.index)


def neighbours(
    vectors: pd.DataFrame, target_users=None, n=30, below=np.inf, skip=0
) -> list[tuple]:
    """Return exact nearest neighbours as (user_id, rank, neighbour_id, similarity) tuples."""
    rows = []
    for user, scores in correlations(vectors).iterrows():
        if target_users is None or user in target_users:
            scores = scores[(scores.index != user) & (scores < below)]
            ranked = scores.iloc[np.argsort(-scores.to_numpy().round(9), kind="stable")]
            rows += [
                (user, rank, *m)
                for rank, m in enumerate(ranked.iloc[skip : skip + n].items(), 1)
            ]
    return rows


def neighbour_recall(
    actual: pd.DataFrame, vectors: pd.DataFrame, below: float = np.inf
) -> float:
    """Validate ``actual`` and return its recall against all users' exact top 30 neighbours."""
    expected = correlations(vectors)
    user_idx, neighbour_idx = (
        expected.index.get_indexer(actual[name]) for name in ("user_id", "neighbour_id")
    )
    scores = expected.to_numpy()
    np.fill_diagonal(scores, -np.inf)
    scores[scores >= below] = -np.inf
    np.testing.assert_allclose(
        actual.similarity, scores[user_idx, neighbour_idx], atol=1e-9
    )
    assert (
        not actual.duplicated(["user_id", "neighbour_id"]).any()
        and actual["rank"].max() <= 30
    )
    top_scores = np.stack([np.sort(row)[-30:].round(9) for row in scores])
    return (
        scores[user_idx, neighbour_idx].round(9) >= top_scores[user_idx, 0]
    ).sum() / np.isfinite(top_scores).sum()


def rank_top_n(candidates: list[tuple], n: int = 30) -> list[tuple]:
    """Rank (user, tie-breakers..., confidence) rows; return top n per user as (user, rank, ...)."""
    by_user = defaultdict(list)
    for user, *rest in sorted(
        candidates, key=lambda row: (-round(row[-1], 9), row[1:-1])
    ):
        by_user[user].append((user, len(by_user[user]) + 1, *rest))
    return [row for rows in by_user.values() for row in rows[:n]]


def candidates(neighbour_rows: list[tuple], ratings: pd.DataFrame) -> list[tuple]:
    """Return candidates as (user_id, item_id, neighbour_id, similarity, confidence) tuples."""
    ratings_by_user = defaultdict(list)
    for user, item, rating in ratings[[*PAIR, "rating"]].itertuples(index=False):
        ratings_by_user[user].append((item, rating))
    return [
        (user, item, neighbour, similarity, 20 * similarity * rating)
        for user, _, neighbour, similarity in neighbour_rows
        for item, rating in ratings_by_user[neighbour]
    ]


@cache
def profile_lists(folder: str) -> list[tuple]:
    """Return profile-based recommendations as (user_id, rank, item_id, confidence) tuples."""
    rows = candidates(
        neighbours(user_profiles(folder), requesters(folder)), split_pairs(folder)
    )
    return rank_top_n(
        [(user, item, score) for user, item, _, _, score in rows if score < 99]
    )


def dense_tensor(cells: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    (user_idx, users), (item_idx, items) = (
        pd.factorize(cells[name], sort=True) for name in PAIR
    )
    tensor = np.zeros((len(users), len(items), len(CHANNELS)))
    tensor[user_idx, item_idx] = cells[CHANNELS]
    return list(users), tensor


@cache
def review_tensor(folder: str) -> tuple[list[str], np.ndarray]:
    cells = scored_reviews(folder).groupby(PAIR)[CHANNELS].mean()
    return dense_tensor(cells.fillna(0).reset_index())


def optimal_channel_weights(
    tensor: np.ndarray, factors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the maximum energy captured by user ``factors`` and the optimal channel weights."""
    core = np.tensordot(factors, tensor, (0, 0)).reshape(-1, tensor.shape[2])
    eigenvalues, eigenvectors = np.linalg.eigh(core.T @ core)
    weights = eigenvectors[:, -1]
    return eigenvalues[-1], weights * np.sign(weights[np.abs(weights).argmax()])


def tucker_optimum(tensor: np.ndarray, rank: int) -> tuple[float, np.ndarray]:
    """Return `optimal_channel_weights` after orthogonal iteration with exact SVD converges."""
    energy, weights = optimal_channel_weights(tensor, np.eye(len(tensor)))
    for _ in range(100):
        factors = np.linalg.svd(tensor @ weights, full_matrices=False)[0][:, :rank]
        prev_weights, (energy, weights) = weights, optimal_channel_weights(
            tensor, factors
        )
        if np.allclose(prev_weights, weights, atol=1e-7):
            break
    return energy, weights


def nonnegative_ridge(
    factors: np.ndarray, ratings: np.ndarray, reg_param: float
) -> np.ndarray:
    """Solve ridge regression with non-negative coefficients using principal pivoting."""
    gram = factors.T @ factors + reg_param * len(ratings) * np.eye(factors.shape[1])
    rhs = factors.T @ ratings
    is_free = np.ones(factors.shape[1], bool)
    while True:
        solution = np.zeros(len(is_free))
        solution[is_free] = np.linalg.solve(
            gram[np.ix_(is_free, is_free)], rhs[is_free]
        )
        infeasible = np.flatnonzero(
            np.where(is_free, solution, gram @ solution - rhs) < -1e-10
        )
        if not len(infeasible):
            return solution
        is_free[infeasible[-1]] ^= True


def als_vectors(
    train: pd.DataFrame,
    rank: int = 20,
    reg_param: float = 0.18,
    init_users: dict | None = None,
) -> dict[str, dict]:
    """Return {kind: {id: vector}} after 20 ALS iterations from random items or ``init_users``."""
    rng = np.random.default_rng(0)
    vectors = {"item": {item: rng.random(rank) for item in sorted(set(train.item_id))}}
    sides = [
        (
            kind,
            fixed_kind,
            train.groupby(f"{kind}_id")[[f"{fixed_kind}_id", "rating"]].agg(list),
        )
        for kind, fixed_kind in (("user", "item"), ("item", "user"))
    ]
    if init_users:
        vectors, sides = {"user": init_users}, sides[::-1]
    for kind, fixed_kind, groups in sides * 20:
        vectors[kind] = {
            key: nonnegative_ridge(
                np.array([vectors[fixed_kind][i] for i in fixed_ids]),
                ratings,
                reg_param,
            )
            for key, fixed_ids, ratings in groups.itertuples()
        }
    return vectors


def _user_item_factors(
    vectors: dict[str, dict], pairs: pd.DataFrame
) -> list[np.ndarray]:
    return [
        np.array([vectors[k][key] for key in pairs[f"{k}_id"]])
        for k in ("user", "item")
    ]


def als_scores(vectors: dict[str, dict], pairs: pd.DataFrame) -> np.ndarray:
    user_factors, item_factors = _user_item_factors(vectors, pairs)
    return (user_factors * item_factors).sum(axis=1)


def als_rmse(vectors: dict[str, dict], pairs: pd.DataFrame) -> float:
    return float(np.sqrt(np.mean((als_scores(vectors, pairs) - pairs.rating) ** 2)))


def als_objective(
    vectors: dict[str, dict], pairs: pd.DataFrame, reg_param: float = 0.18
) -> float:
    l2_penalty = sum(
        (factors**2).sum() for factors in _user_item_factors(vectors, pairs)
    )
    return len(pairs) * als_rmse(vectors, pairs) ** 2 + reg_param * l2_penalty


def min_kmeans_inertia(points: np.ndarray, n_init: int = 100) -> float:
    """Return the lowest within-cluster sum of squares over ``n_init`` random starts of 2-means."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    unique_points = np.unique(points, axis=0)
    for _ in range(n_init):
        centroids = rng.choice(unique_points, 2, replace=False)
        prev_centroids = None
        while not np.array_equal(prev_centroids, centroids):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            prev_centroids = centroids
            centroids = np.array([points[labels == c].mean(axis=0) for c in (0, 1)])
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia
