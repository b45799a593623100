"""Test that multi-model jobs delete each model's intermediate files once no longer needed."""

import threading
from pathlib import Path

import pytest

from reviewrec import runtime
from reviewrec.folders import CHECKPOINT_SETTING


@pytest.fixture
def kinds_left(spark):
    """Return a function giving the name prefixes of this test's scratch tables still on disk."""
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("reviewrec-*/*"))
    return lambda: {
        path.name.split("-")[0]
        for path in set(checkpoint_dir.glob("reviewrec-*/*")) - existing_paths
    }


def test_settled_keeps_result_and_deletes_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    input_df = runtime.materialize(spark.range(10))
    existing_paths = set(checkpoint_dir.rglob("part-*"))

    def build():
        steps = (
            lambda: runtime.materialize(input_df),
            lambda: runtime.checkpoint_to_parquet(input_df, "numbers")[0],
        )
        materialized_df, parquet_df = runtime.run_in_parallel(spark, *steps)
        return materialized_df.union(parquet_df)

    result_df = runtime.settled(spark, build)
    assert (
        len(
            {
                path.parent
                for path in set(checkpoint_dir.rglob("part-*")) - existing_paths
            }
        )
        == 1
    )
    assert (result_df.count(), input_df.count()) == (20, 10)


def test_steps_run_sequentially_when_input_exceeds_disk_budget(spark, settings):
    steps = [threading.get_ident] * 2
    caller_thread_id = threading.get_ident()
    assert caller_thread_id not in runtime.run_within_disk_budget(
        spark.range(1000), *steps
    )
    settings({runtime.WAVE_SETTING: "1000"})
    assert runtime.run_within_disk_budget(spark.range(1000), *steps) == [
        caller_thread_id,
        caller_thread_id,
    ]
