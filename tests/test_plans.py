"""Check query plans and partition sizes to verify that jobs scale to large, skewed data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from reviewrec import folders, runtime
from reviewrec.functions.expressions import utc_month
from reviewrec.operators import ranking
from reviewrec.operators.numbering import top_rows, with_row_numbers
from reviewrec.operators.tiles import SearchSide, Tiling, build_match_table
from reviewrec.plans import preparation, text
from reviewrec.sources.tables import Tables

LARGE_INPUT_CONF = {
    runtime.BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df) -> float:
    sizes = df.select(spark_partition_id().alias("part")).toPandas().part.value_counts()
    return sizes.max() / sizes.sum()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    df = spark.range(0, 120_000, numPartitions=16)
    return df.select(key.alias("key"), F.hash("id").alias("v"))


@pytest.fixture
def unspread(monkeypatch, settings):
    monkeypatch.setattr(runtime, "SPREAD_BYTES_PER_CORE", 0)
    settings({"spark.sql.maxMetadataStringLength": "1000"})


def test_pair_ratings_reads_three_columns_and_shuffles_once(spark, small_dir, unspread):
    plan = get_executed_plan(preparation.pair_ratings(spark, small_dir))
    assert "ReadSchema: struct<user_id:string,item_id:string,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert plan.count("Exchange") == 1 and "partial_avg" in plan


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (text.review_sentiment, "summary"),
        (text.rating_sentiment_mismatch, "summary"),
        (text.summary_tfidf, "review_text"),
    ],
)
def test_text_is_tokenised_once_without_python_udf_or_shuffle(
    spark, small_dir, unspread, job, unread
):
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert unread not in re.search("ReadSchema: .*", plan)[0]


def test_top_items_applies_group_limit_before_shuffle(spark, small_dir):
    top_items_df = ranking.top_items(
        ranking.to_confidence(Tables(spark, small_dir).scores())
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*30, Partial", get_executed_plan(top_items_df)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, settings):
    settings({**LARGE_INPUT_CONF, runtime.BROADCAST_SETTING: "100000"})
    for length, expect_broadcast in ((10, True), (10_000, False)):
        lookup_df = spark.range(100).select(
            col("id").alias("key"), lit("x" * length).alias("text")
        )
        plan = get_executed_plan(skewed.join(runtime.prepare_lookup(lookup_df), "key"))
        assert ("BroadcastHashJoin" in plan) == expect_broadcast


def test_large_lookup_join_splits_skewed_partition(skewed, settings):
    settings(LARGE_INPUT_CONF)
    joined_df = skewed.join(
        runtime.prepare_lookup(skewed.groupBy("key").count()), "key", "left"
    )
    assert largest_partition_share(runtime.materialize(joined_df)) < 0.1


def test_top_rows_after_join_uses_skew_join_and_partial_limit(skewed, settings):
    settings(LARGE_INPUT_CONF)
    joined_df = skewed.join(
        runtime.prepare_lookup(skewed.groupBy("key").count()), "key"
    )
    top_df = top_rows(joined_df, ["key"], ["v"], 2, after_join=True)
    assert len(top_df.collect()) == 2 * 5000
    final_plan = get_executed_plan(top_df).split("Initial Plan")[0]
    assert "skew=true" in final_plan and "2, Partial" in final_plan


def test_row_numbering_splits_hot_key_across_partitions(skewed, settings):
    settings(LARGE_INPUT_CONF)
    tied_df = skewed.withColumn("v", lit(1))
    assert (
        largest_partition_share(with_row_numbers(tied_df, ["key"], ["v"], "place"))
        < 0.15
    )


def test_skewed_cell_is_split_into_bounded_tiles(spark):
    df = spark.range(6000).selectExpr(
        "string(id) AS id", "int(if(id < 5000, 0, id % 9)) AS cell"
    )
    side = SearchSide.of(df)

    def report_tile_size(queries, members):
        size = float(max(len(queries), len(members)))
        return build_match_table(queries, members, [([0], [0], [size])])

    sizes = Tiling(side, side, block_rows=1000).apply(report_tile_size).toPandas().score
    assert len(sizes) >= 25 and sizes.max() < 1100


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(folders.CHECKPOINT_SETTING)
    existing_paths = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = runtime.materialize(spark.range(5))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_paths and df.count() == 5
    )
    assert folders.ScratchPath(spark, "trial").path.startswith(
        f"file:{checkpoint_dir}/"
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_SETTING):
        folders.get_run_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_timestamp_ntz_is_treated_as_utc(spark):
    reviews_df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-01 00:00:00' AS reviewed_at")
    timestamps_df = Tables(spark, {"reviews": reviews_df}).select(
        "reviews", "reviewed_at"
    )
    assert (
        str(timestamps_df.select(utc_month("reviewed_at")).first()[0]) == "2024-03-01"
    )
