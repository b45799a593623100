"""Force the large-input search paths on small datasets and compare them with brute force."""

import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, lit, size

from reviewrec.operators import cells, lookalikes, neighbours, points, tiles
from reviewrec.operators.components import connected_components
from reviewrec.operators.neighbours import SearchConfig
from reviewrec.plans.similarity import profile_vectors
from reviewrec.sources.tables import Tables
from tests import brute_force
from tests.comparison import assert_same_rows, sorted_rows

PARTITIONED_SEARCH = SearchConfig(cell_rows=40, block_rows=64, undivided_work=0)


def create_vectors_df(spark, user_vectors: pd.DataFrame):
    rows = list(zip(user_vectors.index, user_vectors.to_numpy().tolist()))
    return spark.createDataFrame(rows, "user_id string, features array<double>")


def assign_user_ids(matrix: np.ndarray) -> pd.DataFrame:
    ids = np.random.default_rng(0).permutation(len(matrix))
    return pd.DataFrame(matrix, [f"u{n}" for n in ids])


def generate_clustered_vectors(count: int, dim: int, cluster_std: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, dim))
    return centres[rng.integers(12, size=count)] + cluster_std * rng.normal(
        size=(count, dim)
    )


@pytest.fixture(scope="module")
def crowd() -> pd.DataFrame:
    """Return clustered user vectors with edge cases.

    A third are multiples of one vector, 90 form a chain of near-duplicates and one is constant.
    """
    matrix = generate_clustered_vectors(600, 8, 0.2)
    matrix[:200] = matrix[0] * np.arange(1, 201)[:, None]
    angles = np.linspace(0, 2.5, 90)[:, None]
    matrix[200:290] = np.cos(angles) * ([1, -1] * 4) + np.sin(angles) * (
        [1, 1, -1, -1] * 2
    )
    matrix[290] = 3.0
    return assign_user_ids(matrix)


@pytest.mark.parametrize("rule", [{}, {"below": 0.999, "skip": 1}, {"n": 250}])
def test_partitioned_search_returns_exact_neighbours(spark, crowd, rule):
    point_set = points.build_dense_points(create_vectors_df(spark, crowd))
    actual = neighbours.find_nearest_neighbours(
        point_set, search=PARTITIONED_SEARCH, **rule
    )
    assert_same_rows(actual, brute_force.neighbours(crowd, **rule))


@pytest.mark.parametrize("rule", [{"n": 3}, {"n": 40, "below": 0.5, "skip": 1}])
def test_partitioned_search_preserves_tie_order(spark, rule):
    user_vectors = assign_user_ids(
        np.random.default_rng(7).integers(0, 2, (700, 7)).astype(float)
    )
    point_set = points.build_dense_points(create_vectors_df(spark, user_vectors))
    actual = neighbours.find_nearest_neighbours(
        point_set, search=SearchConfig(16, 64, undivided_work=0), **rule
    )
    assert_same_rows(actual, brute_force.neighbours(user_vectors, **rule))


@pytest.mark.parametrize("vectors", [Tables.factors, profile_vectors])
def test_exact_search_scores_at_most_half_of_all_pairs(
    spark, large_dir, caplog, vectors
):
    point_set = points.build_dense_points(vectors(Tables(spark, large_dir)))
    with caplog.at_level(logging.DEBUG, tiles.log.name):
        result_df = neighbours.find_nearest_neighbours(
            point_set, search=SearchConfig(cell_rows=64, undivided_work=0)
        )
    intra_cell_pairs, inter_cell_pairs = [
        record.args[0] for record in caplog.records if record.name == tiles.log.name
    ]
    assert 0 < inter_cell_pairs <= (point_set.count**2 - intra_cell_pairs) / 2
    sort_keys = [("user_id", "ascending"), ("rank", "ascending")]
    actual, expected = (
        df.drop("similarity").toArrow().sort_by(sort_keys).to_pydict()
        for df in (
            result_df,
            neighbours.find_nearest_neighbours(
                point_set, search=SearchConfig(undivided_work=2**62)
            ),
        )
    )
    assert actual == expected
    scored_fraction = (intra_cell_pairs + inter_cell_pairs) / point_set.count**2
    if scored_fraction > 0.5 and vectors is profile_vectors:
        pytest.xfail(
            f"{scored_fraction:.1%}: bounds rule out little, and a cell's own pairs count twice"
        )
    assert scored_fraction <= 0.5


def test_search_returns_neighbours_for_target_users_only(spark, crowd):
    target_ids = [*crowd.index[195:205], "unknown", None, crowd.index[200]]
    targets_df = spark.createDataFrame(
        [(user,) for user in target_ids], "user_id string"
    )
    point_set = points.build_dense_points(create_vectors_df(spark, crowd), targets_df)
    actual = neighbours.find_nearest_neighbours(point_set, search=PARTITIONED_SEARCH)
    assert_same_rows(actual, brute_force.neighbours(crowd, set(target_ids)))


def test_bounds_prune_most_cells_for_clustered_points(spark):
    point_set = points.build_dense_points(
        create_vectors_df(
            spark, assign_user_ids(generate_clustered_vectors(1200, 16, 0.1))
        )
    )
    cell_index = cells.partition_into_cells(point_set, 50)
    queries_df = cell_index.queries.rows.withColumn("floor", lit(0.97))
    (avg_probed_cells,) = queries_df.agg(avg(size(cell_index.within_reach()))).first()
    assert avg_probed_cells < len(cell_index.radii) / 4


@pytest.mark.parametrize("spread", [0.3, 30.0], ids=["clustered", "shapeless"])
def test_approximate_search_meets_recall_target(spark, spread):
    user_vectors = assign_user_ids(generate_clustered_vectors(1500, 12, spread))
    search = SearchConfig(cell_rows=40, undivided_work=0)
    actual = sorted_rows(
        neighbours.find_approximate_neighbours(
            create_vectors_df(spark, user_vectors), search=search
        )
    )
    exact_pairs = {
        (user, other) for user, _, other, _ in brute_force.neighbours(user_vectors)
    }
    assert (
        0.93
        < sum((user, other) in exact_pairs for user, _, other, _ in actual)
        / len(exact_pairs)
        < 1
    )
    correlations = brute_force.correlations(user_vectors)
    assert_same_rows(
        actual,
        brute_force.rank_top_n(
            [(u, o, correlations.at[u, o]) for u, _, o, _ in actual]
        ),
    )


def find_similar_pairs(user_vectors: pd.DataFrame) -> list[tuple]:
    pairs = brute_force.correlations(user_vectors).stack()
    return [
        (a, b, similarity)
        for (a, b), similarity in pairs[pairs >= 0.999].items()
        if a < b
    ]


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for left, right, *_ in edges:
        if right not in component_by_node.get(left, ()):
            merged = frozenset(
                {
                    left,
                    right,
                    *component_by_node.get(left, ()),
                    *component_by_node.get(right, ()),
                }
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_partitioned_search_finds_each_near_identical_pair_once(spark, crowd):
    actual = lookalikes.find_near_identical_pairs(
        create_vectors_df(spark, crowd), search=PARTITIONED_SEARCH
    )
    assert_same_rows(actual, find_similar_pairs(crowd))


def test_near_identical_groups_are_transitive_across_cells(spark, crowd):
    groups = find_connected_components(find_similar_pairs(crowd))
    assert sorted(map(len, groups))[-2] >= 90
    actual = lookalikes.find_near_identical_groups(
        create_vectors_df(spark, crowd), search=PARTITIONED_SEARCH
    )
    assert_same_rows(actual, [(user, min(g), len(g)) for g in groups for user in g])


def test_connected_components_on_graph_too_large_for_one_task(spark):
    chain = [(f"c{n:04d}", f"c{n + 1:04d}") for n in range(500)]
    star = [("hub", f"s{n}") for n in range(300)]
    edges = [
        *chain,
        *star,
        *[(f"a{n}", f"b{n}") for n in range(50)],
        ("x", "y"),
        ("y", "x"),
    ]
    actual = connected_components(
        spark.createDataFrame(edges), task_edges=100
    ).toPandas()
    assert actual.node.is_unique
    assert set(
        actual.groupby("label").node.agg(frozenset)
    ) == find_connected_components(edges)


@pytest.mark.parametrize(
    "search",
    [neighbours.EXACT_SEARCH, PARTITIONED_SEARCH],
    ids=["undivided", "divided"],
)
def test_search_is_exact_with_rare_terms_stored_sparsely(spark, search):
    rng = np.random.default_rng(5)
    weights = rng.random((200, 60)) * (
        rng.random((200, 60)) < 1 / np.arange(2, 62) ** 0.7
    )
    user_vectors = assign_user_ids(np.column_stack([weights, rng.integers(0, 3, 200)]))
    profiles_df = spark.createDataFrame(
        [
            (
                user,
                [(f"t{i}", weight) for i, weight in enumerate(row[:-1]) if weight],
                row[-1],
            )
            for user, row in zip(user_vectors.index, user_vectors.to_numpy().tolist())
        ],
        "user_id string, terms array<struct<term: string, weight: double>>, rating double",
    )
    frequencies = [(f"t{n}", 60 - n) for n in range(60)]
    vocabulary_df = spark.createDataFrame(frequencies, ["term", "frequency"])
    point_set = points.build_sparse_points(profiles_df, vocabulary_df, dense_terms=6)
    assert point_set.width < 10
    actual = neighbours.find_nearest_neighbours(point_set, search=search)
    assert_same_rows(actual, brute_force.neighbours(user_vectors))


def test_incomplete_and_constant_vectors_are_excluded(spark):
    rows = [
        ("a", [1.0, 2.0, 4.0]),
        ("tiny", [1e-200, 2e-200, 4e-200]),
        ("gap", [1.0, None, 3.0]),
        ("undefined", [1.0, float("nan"), 3.0]),
        ("flat", [2.0, 2.0, 2.0]),
        ("none", None),
        (None, [3.0, 2.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, "user_id string, features array<double>")
    expected = [("a", 1, "tiny", 1.0), ("tiny", 1, "a", 1.0)]
    assert_same_rows(neighbours.find_profile_neighbours(vectors_df), expected)
