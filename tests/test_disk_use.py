"""Test shuffle and checkpoint disk usage of nearest-neighbour searches."""

import re
import time
import tracemalloc
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from reviewrec.folders import CHECKPOINT_SETTING
from reviewrec.operators import neighbours, points, tiles
from reviewrec.operators.neighbours import SearchConfig
from reviewrec.runtime import (
    BROADCAST_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    WAVE_SETTING,
    checkpoint_to_parquet,
)
from tests import brute_force
from tests.comparison import assert_same_rows, sorted_rows
from tests.test_search import (
    create_vectors_df,
    generate_clustered_vectors,
    assign_user_ids,
)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Return a function listing the on-disk bytes of each shuffle created during the test.

    Garbage collection deletes shuffle files even when cleanup is disabled, so in that case their
    sizes are recorded after each Parquet write.
    """
    block_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(directory.getPath()) for directory in block_manager.localDirs()]

    def get_shuffle_sizes() -> Counter:
        sizes = Counter()
        for path in (
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[int(re.findall(r"\d+", path.name)[0])] += path.stat().st_size
        return sizes

    baseline_shuffle_id, recorded_sizes, original_write = (
        max(get_shuffle_sizes(), default=-1),
        Counter(),
        DataFrameWriter.parquet,
    )

    def write_and_record_sizes(*args, **kwargs) -> None:
        nonlocal recorded_sizes
        original_write(*args, **kwargs)
        if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "false":
            recorded_sizes |= get_shuffle_sizes()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
    return lambda: [
        size
        for shuffle_id, size in (recorded_sizes | get_shuffle_sizes()).items()
        if shuffle_id > baseline_shuffle_id
    ]


def test_query_is_shuffled_once_for_many_small_cells(spark, settings, shuffles):
    settings({SHUFFLE_CLEANUP_SETTING: "false"})
    user_vectors = assign_user_ids(generate_clustered_vectors(1000, 200, 30.0))
    actual = sorted_rows(
        neighbours.find_approximate_neighbours(
            create_vectors_df(spark, user_vectors), n=5
        )
    )
    assert max(shuffles()) < 4 * user_vectors.to_numpy().nbytes
    correlations = brute_force.correlations(user_vectors)
    assert len(actual) == 5 * len(user_vectors)
    assert_same_rows(
        actual,
        brute_force.rank_top_n(
            [
                (user, neighbour, correlations.at[user, neighbour])
                for user, _, neighbour, _ in actual
            ]
        ),
    )


def test_parquet_checkpoint_cleans_up_shuffle_files(spark, shuffles):
    checkpointed_df, _ = checkpoint_to_parquet(
        spark.range(1000).repartition(4), "numbers"
    )
    deadline = time.monotonic() + 10
    while shuffles() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffles()
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    assert checkpointed_df.count() == 1000


def test_user_pairs_are_scored_in_batches(spark, settings, shuffles):
    no_broadcast_conf = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    settings(
        {**no_broadcast_conf, SHUFFLE_CLEANUP_SETTING: "false", WAVE_SETTING: "6000000"}
    )
    user_vectors = assign_user_ids(generate_clustered_vectors(24, 5000, 1.0))
    correlations = brute_force.correlations(user_vectors)
    pairs = [
        (a, b) for a in user_vectors.index for b in user_vectors.index if a != b
    ] + [("u1", "u2")]
    unmatched_pairs = [("u1", "unknown"), (None, "u1")]
    pairs_df = spark.createDataFrame(
        pairs + unmatched_pairs, "user_id string, neighbour_id string"
    )
    actual_df = neighbours.add_user_similarity(
        create_vectors_df(spark, user_vectors), pairs_df
    )
    assert_same_rows(actual_df, [(a, b, correlations.at[a, b]) for a, b in pairs])
    assert max(shuffles()) < len(pairs) * 5000 * 8 / 2


@pytest.mark.parametrize("undivided_work", [0, 2**62], ids=["divided", "undivided"])
def test_exact_search_shuffles_one_batch_at_a_time(
    spark, settings, shuffles, monkeypatch, undivided_work
):
    monkeypatch.setattr(tiles, "UNMERGED_LISTS", 1)
    settings({SHUFFLE_CLEANUP_SETTING: "false", WAVE_SETTING: "3000000"})
    user_vectors = assign_user_ids(generate_clustered_vectors(500, 150, 30.0))
    dense_points = points.build_dense_points(create_vectors_df(spark, user_vectors))
    actual_df = neighbours.find_nearest_neighbours(
        dense_points, n=4, search=SearchConfig(20, 50, undivided_work)
    )
    assert_same_rows(actual_df, brute_force.neighbours(user_vectors, n=4))
    assert max(shuffles()) < 2_500_000


def test_search_for_few_users_leaves_no_vector_copy_on_disk(spark):
    user_vectors = assign_user_ids(generate_clustered_vectors(400, 360, 1.0))
    targets_df = spark.createDataFrame([("u1",), ("u2",)], "user_id string")
    dense_points = points.build_dense_points(
        create_vectors_df(spark, user_vectors), targets_df
    )
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    actual_df = neighbours.find_nearest_neighbours(
        dense_points, search=SearchConfig(40, undivided_work=0)
    )
    retained_bytes = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("part-*")) - existing_files
    )
    assert retained_bytes < user_vectors.to_numpy().nbytes / 4
    assert_same_rows(actual_df, brute_force.neighbours(user_vectors, {"u1", "u2"}))


@pytest.mark.parametrize("step", [1, 2], ids=["everyone", "some"])
def test_queries_probing_most_partitions_are_not_replicated(
    spark, settings, shuffles, monkeypatch, step
):
    monkeypatch.setattr(tiles, "SWEEP_BLOCKS", 8)
    settings({SHUFFLE_CLEANUP_SETTING: "false"})
    vectors = generate_clustered_vectors(400, 400, 30.0)
    vectors[350:] = vectors[:50]
    user_vectors = assign_user_ids(vectors)
    target_users = user_vectors.index[::step].tolist()
    targets_df = spark.createDataFrame(
        [(user,) for user in target_users], "user_id string"
    )
    dense_points = points.build_dense_points(
        create_vectors_df(spark, user_vectors), targets_df
    )
    actual_df = neighbours.find_nearest_neighbours(
        dense_points, n=4, search=SearchConfig(20, 50, 0), last_use=True
    )
    assert_same_rows(
        actual_df, brute_force.neighbours(user_vectors, set(target_users), n=4)
    )
    assert max(shuffles()) < 2 * vectors.nbytes
