"""Test that streams support any lexicon size and that cost scales with batch, not state, size."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from reviewrec import folders
from reviewrec.operators.ratings import CHANNELS
from reviewrec.runtime import BROADCAST_SETTING
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Tables, source_locations
from reviewrec.streaming import jobs, jobs_sql
from reviewrec.streaming.totals import RunningMeans, to_total_deltas
from tests.comparison import assert_same_rows, query_arrow

SCORING_STREAMS = {
    jobs.stream_user_profiles: jobs_sql.CURRENT_USER_PROFILES,
    jobs.stream_item_monthly_sentiment: jobs_sql.ITEM_MONTHLY_SENTIMENT,
}


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        s for s in map(leaves.apply, range(leaves.size())) if "parquet" in s.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("job", SCORING_STREAMS, ids=lambda job: job.__name__)
@pytest.mark.parametrize(("padding", "broadcast_bytes"), [(40_000, 1 << 26), (0, 0)])
def test_stream_supports_large_or_non_broadcast_lexicon(
    spark, small_dir, settings, job, padding, broadcast_bytes
):
    settings({BROADCAST_SETTING: str(broadcast_bytes)})
    padding_df = spark.range(padding).selectExpr(
        "'unused' || id", "'word'", "1D", "1D", "NULL"
    )
    lexicon_df = Tables(spark, small_dir).lexicon().union(padding_df)
    actual = job(spark, source_locations(small_dir) | {"sentiment_lexicon": lexicon_df})
    assert_same_rows(actual, query_arrow(small_dir, SCORING_STREAMS[job]))


def test_small_batch_reads_only_parquet_pages_of_its_buckets(spark, tmp_path, settings):
    settings(
        {"parquet.page.row.count.limit": "200", "spark.sql.adaptive.enabled": "false"}
    )

    def create_batch(size: int):
        df = spark.range(size).withColumns({name: lit(2.0) for name in CHANNELS})
        return to_total_deltas(df, "id")

    means = RunningMeans(Output(spark, str(tmp_path)), "means", ["id"])
    for batch_id, size in enumerate([100_000, 100_000, 50_000]):
        means.add(create_batch(size), batch_id)
    current_df = means.current(create_batch(2))
    assert count_scanned_rows(current_df) < 250_000 / 20
    assert_same_rows(
        current_df.select("id", "count", "rating"), [(0, 3, 2.0), (1, 3, 2.0)]
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_ingest_review_files, jobs.stream_user_profiles]
)
def test_batches_clean_up_scratch_data(spark, small_dir, tmp_path, job):
    checkpoint_dir = Path(spark.conf.get(folders.CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    job(spark, small_dir, str(tmp_path))
    assert set(checkpoint_dir.glob("*/*")) <= existing_paths
