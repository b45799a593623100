"""Test that stateful jobs produce the same tables after failures, reruns and incremental loads."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewrec import folders
from reviewrec.operators import ratings
from reviewrec.plans import ingestion, ingestion_sql, profiling
from reviewrec.sources import store
from reviewrec.sources.store import COMMIT_MARKER, Output
from reviewrec.sources.tables import Tables, source_locations
from reviewrec.streaming import jobs as streams
from reviewrec.streaming import jobs_sql
from tests import brute_force
from tests.comparison import assert_same_rows, query_arrow, sorted_rows

STREAMS = [
    (streams.stream_ingest_review_files, "ledger", jobs_sql.FILE_LEDGER),
    (streams.stream_pair_ratings, "pair_ratings", jobs_sql.CURRENT_PAIR_RATINGS),
    (streams.stream_user_profiles, "user_profiles", jobs_sql.CURRENT_USER_PROFILES),
    (streams.stream_user_profiles, "user_items", jobs_sql.CURRENT_USER_PROFILES),
    (
        streams.stream_item_monthly_sentiment,
        "item_months",
        jobs_sql.ITEM_MONTHLY_SENTIMENT,
    ),
    (streams.stream_score_error, "error_sums", jobs_sql.MONTHLY_SCORE_ERROR),
    (streams.stream_serve_requests, "answers", jobs_sql.REQUEST_ANSWERS),
]


class Stopped(Exception):
    pass


@pytest.fixture
def stop_once(monkeypatch):
    """Fail the next commit whose path contains a substring, before or after writing its marker."""

    def inject_failure(path_substring: str, committed: bool = False) -> None:
        original_touch = folders.touch
        pending = [path_substring]

        def failing_touch(spark, path: str) -> None:
            should_fail = bool(pending) and path_substring in path
            if committed or not should_fail:
                original_touch(spark, path)
            if should_fail:
                raise Stopped(pending.pop())

        monkeypatch.setattr(folders, "touch", failing_touch)

    return inject_failure


def count_commits(output_dir: Path) -> Counter:
    return Counter(
        marker.parent.parent.name for marker in output_dir.rglob(COMMIT_MARKER)
    )


def deliver(source: str, landing_dir: Path, row_slice: slice) -> None:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        pq.read_table(source)[row_slice], landing_dir / f"from{row_slice.start}.parquet"
    )


@pytest.mark.parametrize(
    ("job", "table", "sql"), STREAMS, ids=[table for _, table, _ in STREAMS]
)
def test_restarted_stream_commits_each_batch_exactly_once(
    spark, awkward_dir, tmp_path, stop_once, job, table, sql
):
    stop_once(f"/{table}/0000000001-part-batch0", committed=True)
    stop_once(f"/{table}/0000000002-part-batch1")
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), query_arrow(awkward_dir, sql)
    )
    assert count_commits(tmp_path)[table] == 3


def test_stream_ingests_new_files_and_skips_duplicates(spark, awkward_dir, tmp_path):
    source = source_locations(awkward_dir)["review_files"]
    inputs = {"review_files": tmp_path / "inbox"}
    for row_slice in (slice(0, 5), slice(3, None)):
        deliver(source, tmp_path / "inbox", row_slice)
        ledger_df = streams.stream_ingest_review_files(
            spark, inputs, str(tmp_path / "out")
        )
    assert_same_rows(ledger_df, query_arrow(awkward_dir, jobs_sql.FILE_LEDGER))
    ingested_df = (
        Output(spark, tmp_path / "out/file_stream").table("delivered_reviews").read()
    )
    assert_same_rows(
        ingested_df, query_arrow(awkward_dir, ingestion_sql.ACCEPTED_RECORDS)
    )


def test_stream_ingests_rows_appended_to_existing_file(spark, small_dir, tmp_path):
    reviews = pq.read_table(source_locations(small_dir)["reviews"])
    path = tmp_path / "reviews.parquet"
    for row_count in (500, len(reviews)):
        pq.write_table(reviews[:row_count], path)
        actual = streams.stream_pair_ratings(
            spark, {"reviews": path}, str(tmp_path / "out")
        )
    assert_same_rows(actual, query_arrow(small_dir, jobs_sql.CURRENT_PAIR_RATINGS))


def test_serves_requests_arriving_during_recommendation_precompute(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = source_locations(awkward_dir)
    original_drain = streams.drain
    source = inputs["recommendation_requests"]

    def drain_with_late_requests(*args) -> None:
        deliver(source, tmp_path, slice(20, None))
        original_drain(*args)

    deliver(source, tmp_path, slice(0, 20))
    monkeypatch.setattr(streams, "drain", drain_with_late_requests)
    responses_df = streams.stream_serve_requests(
        spark, inputs | {"recommendation_requests": tmp_path}
    )
    assert_same_rows(responses_df, query_arrow(awkward_dir, jobs_sql.REQUEST_ANSWERS))


@pytest.mark.parametrize("committed", [False, True])
def test_each_file_is_merged_once(spark, awkward_dir, tmp_path, stop_once, committed):
    source = source_locations(awkward_dir)["review_files"]
    output = tmp_path / "out"
    inputs = {**source_locations(awkward_dir), "review_files": tmp_path / "inbox"}
    deliver(source, tmp_path / "inbox", slice(0, 2))
    stop_once("pair_totals/0000000002", committed)
    with pytest.raises(Stopped):
        ingestion.merge_delivered_ratings(spark, inputs, output)
    assert (
        Output(spark, output).table("pair_totals", brute_force.PAIR).read().count() > 0
    )

    deliver(source, tmp_path / "inbox", slice(2, None))
    for _ in range(2):
        merged_df = ingestion.merge_delivered_ratings(spark, inputs, output)
        assert_same_rows(
            merged_df, query_arrow(awkward_dir, ingestion_sql.MERGED_RATINGS)
        )
    assert count_commits(output)["pair_totals"] == 2 + committed


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingestion.extend_id_dictionaries, ingestion_sql.EXTENDED_DICTIONARIES),
        (ingestion.ingest_review_files, ingestion_sql.ACCEPTED_RECORDS),
    ],
    ids=["dictionaries", "files"],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, job, sql):
    job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), query_arrow(awkward_dir, sql)
    )


def test_incremental_profile_refresh_matches_single_batch(
    spark, small_dir, tmp_path, stop_once
):
    source = source_locations(small_dir)["review_files"]
    output = tmp_path / "out"
    inputs = {**source_locations(small_dir), "review_files": tmp_path / "inbox"}
    initial_profiles = sorted_rows(profiling.build_user_profiles(spark, inputs, output))
    deliver(source, tmp_path / "inbox", slice(4, None))
    stop_once("/profiles/")
    with pytest.raises(Stopped):
        profiling.refresh_user_profiles(spark, inputs, output)
    assert_same_rows(
        Tables(spark, {"profiles": output / "profiles"}).whole("profiles"),
        initial_profiles,
    )

    profiling.refresh_user_profiles(spark, inputs, output)
    deliver(source, tmp_path / "inbox", slice(0, 6))
    expected = sorted_rows(profiling.refresh_user_profiles(spark, small_dir))
    for _ in range(2):
        assert_same_rows(
            profiling.refresh_user_profiles(spark, inputs, output), expected, 1e-7
        )
    assert (count_commits(output)["profiles"], count_commits(output)["vocabulary"]) == (
        3,
        1,
    )


def test_small_upserts_are_compacted_without_full_rewrite(
    spark, tmp_path, monkeypatch, stop_once
):
    def create_df(start: int, end: int, value: int):
        return spark.range(start, end, 1, 1).selectExpr("id", f"{value} AS value")

    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    table = Output(spark, str(tmp_path)).table("values", ["id"])
    table.replace(create_df(0, 20_000, 0))
    base_version = table.latest()
    expected = dict.fromkeys(range(20_000), 0)
    for step in range(1, 6):
        if step >= 4:
            stop_once("-fold-", committed=step == 5)
            with pytest.raises(Stopped):
                table.add(create_df(step, step + 2, step), f"step{step}")
            assert table.is_at(f"step{step - 1}")
            assert sorted(sorted_rows(table.read())) == sorted(expected.items())
        table.add(create_df(step, step + 2, step), f"step{step}")
        expected |= {step: step, step + 1: step}
    assert [version.kind for version in table.live_versions()] == [
        "full",
        "fold",
        "part",
    ]
    assert table.live_versions()[0] == base_version
    assert sorted(sorted_rows(table.read())) == sorted(expected.items())

    table.add(create_df(5, 60_000, 6))
    table.add(create_df(0, 1, 7))
    expected |= dict.fromkeys(range(5, 60_000), 6) | {0: 7}
    assert [version.kind for version in table.live_versions()] == ["full", "part"]
    assert sorted(sorted_rows(table.read())) == sorted(expected.items())
