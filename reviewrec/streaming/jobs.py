"""Streaming jobs. Each processes the input added since its last run and returns its result table.

Each job stores its tables and checkpoint in its own subdirectory of ``output_dir``. None uses a
watermark, so late reviews are never dropped and duplicates are detected after any delay. State
therefore grows with the number of keys and should be kept in the RocksDB state store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, struct, try_divide

from reviewrec.functions.expressions import utc_month
from reviewrec.operators import sentiment
from reviewrec.operators.ratings import (
    CHANNELS,
    PAIR,
    distinct_user_ids,
    filter_by_users,
    drop_null_ids,
)
from reviewrec.plans.serving import stored_model_recommendations
from reviewrec.runtime import run_in_parallel, prepare_lookup, spilled, workspace
from reviewrec.sources import deliveries
from reviewrec.sources.store import Output, content_checksum
from reviewrec.sources.tables import Inputs, Tables
from reviewrec.streaming.feeds import open_input_stream
from reviewrec.streaming.sinks import add_once, drain, upsert_stream
from reviewrec.streaming.totals import (
    RunningMeans,
    to_total_deltas,
    with_bucket,
    affected_buckets_filter,
)


def stream_ingest_review_files(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new review file exactly once and track accepted and rejected records.

    Appends to ``delivered_reviews``, ``quarantine`` and ``ledger``, and returns ``ledger``.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("file_stream")
    files = open_input_stream(tables, output, "review_files", "file_id", "csv_text")
    ledger = output.table("ledger")
    transforms = {
        output.table("delivered_reviews"): deliveries.accepted,
        output.table("quarantine"): deliveries.rejected,
        ledger: deliveries.ledger,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spilled(deliveries.parse_deliveries(batch_df), "records") as parsed:
            writes = [
                partial(add_once, t, fn(parsed), batch_id)
                for t, fn in transforms.items()
            ]
            run_in_parallel(batch_df.sparkSession, *writes)

    drain(files.dropDuplicates(["file_id"]), output, "append", process_batch)
    return ledger.read_or_empty(
        deliveries.ledger(deliveries.parse_deliveries(files)).schema
    )


def stream_pair_ratings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``pair_ratings``, the mean rating per user-item pair."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("rating_stream")
    pair_ratings = (
        drop_null_ids(
            open_input_stream(tables, output, "reviews", "review_id", *PAIR, "rating")
        )
        .groupBy(PAIR)
        .agg(
            avg("rating").alias("rating"),
            count("*").alias("review_count"),
            F.max("review_id").alias("last_review_id"),
        )
    )
    return upsert_stream(pair_ratings, output, output.table("pair_ratings", PAIR))


def _empty_like(stream: DataFrame) -> DataFrame:
    return stream.sparkSession.createDataFrame([], stream.schema)


def stream_user_profiles(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's name, rating and sentiment, weighting items equally.

    ``user_items`` holds the means per user-item pair. Each batch retracts its pairs' old means from
    the sums in ``user_profiles`` and adds the new ones, which avoids rescanning user history.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("profile_stream")
    columns = ("review_id", *PAIR, "user_name", "rating", "review_text")
    reviews = open_input_stream(tables, output, "reviews", *columns).dropna(
        subset="user_id"
    )
    score_sentiment = sentiment.make_sentiment_scorer(tables.lexicon())
    pair_means = RunningMeans(output, "user_items", PAIR)
    user_means = RunningMeans(output, "user_profiles", ["user_id"], least=["first"])

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        return to_total_deltas(
            score_sentiment(batch_df),
            *PAIR,
            struct("review_id", "user_name").alias("first"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pair_means.has(batch_id):
            return
        with spilled(compute_deltas(batch_df), "batch") as deltas:
            pair_deltas = drop_null_ids(deltas).drop("first")
            with spilled(pair_means.current(pair_deltas), "pairs") as old_pairs:
                retractions = to_total_deltas(old_pairs, "user_id", sign=-1)
                mean_deltas = retractions.union(
                    to_total_deltas(
                        pair_means.updated(old_pairs, pair_deltas), "user_id"
                    )
                )
                user_deltas = mean_deltas.unionByName(
                    deltas["user_id", "first"], allowMissingColumns=True
                )
                # Write users first: a replay needs the old pair means to recompute the user deltas.
                user_means.add(user_deltas, batch_id, user_means.current(deltas))
                pair_means.add(pair_deltas, batch_id, old_pairs)

    drain(reviews, output, "append", process_batch)
    stored = user_means.table.read_or_empty(
        user_means.merged(compute_deltas(_empty_like(reviews))).schema
    )
    return stored.select(
        "user_id", "first.user_name", col("count").alias("items"), *CHANNELS
    )


def stream_item_monthly_sentiment(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Track each item's review count, rating and sentiment by review month in ``item_months``."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("sentiment_stream")
    columns = ("review_id", "item_id", "rating", "review_text", "reviewed_at")
    reviews = open_input_stream(tables, output, "reviews", *columns)
    score_sentiment = sentiment.make_sentiment_scorer(tables.lexicon())
    monthly_means = RunningMeans(output, "item_months", ["item_id", "month"])

    def compute_deltas(batch_df: DataFrame) -> DataFrame:
        scored = score_sentiment(batch_df.dropna(subset=["item_id", "reviewed_at"]))
        return monthly_means.merged(
            to_total_deltas(scored, "item_id", utc_month("reviewed_at").alias("month"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spilled(compute_deltas(batch_df), "batch") as deltas:
            monthly_means.add(deltas, batch_id)

    drain(reviews, output, "append", process_batch)
    stored = monthly_means.table.read_or_empty(
        compute_deltas(_empty_like(reviews)).schema
    )
    return stored.select(
        *monthly_means.key, col("count").alias("review_count"), *CHANNELS
    )


def stream_score_error(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Monitor drift by tracking the monthly RMSE of stored predictions against incoming ratings.

    Each micro-batch is joined as a batch query so that skewed join keys can be split, and its
    partial sums are appended to ``error_sums``.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("error_stream")
    reviews = open_input_stream(
        tables, output, "reviews", *PAIR, "rating", "reviewed_at"
    ).dropna()
    predictions = prepare_lookup(
        tables.scores().dropna().groupBy(PAIR).agg(avg("score").alias("score"))
    )

    def aggregate_errors(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.join(predictions, PAIR, "left")
            .groupBy(utc_month("reviewed_at").alias("month"))
            .agg(
                count("*").alias("review_count"),
                count("score").alias("matched"),
                F.sum((col("score") - col("rating")) ** 2).alias("squared_error"),
            )
        )

    table = output.table("error_sums")
    drain(
        reviews,
        output,
        "append",
        lambda batch_df, batch_id: add_once(
            table, aggregate_errors(batch_df), batch_id
        ),
    )
    return (
        table.read_or_empty(aggregate_errors(reviews).schema)
        .groupBy("month")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("matched").alias("matched"),
            sqrt(try_divide(F.sum("squared_error"), F.sum("matched"))).alias("rmse"),
        )
    )


def stream_serve_requests(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Serve each request exactly once with the merged top 30 items from the two stored models.

    Recommendations for all users are precomputed in ``lists``, which is rebuilt only when the
    models or ratings change. Each batch looks up its users there and appends to ``answers``.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir).within("request_stream")
    requests = open_input_stream(
        tables, output, "recommendation_requests", "request_id", "user_id"
    )
    answers = output.table("answers")
    all_recs = output.table("lists").reuse_or_build(
        lambda: with_bucket(stored_model_recommendations(tables), "user_id"),
        content_checksum(tables.scores(), tables.factors(), tables.ratings()),
    )

    def join_recommendations(batch_df: DataFrame, recs: DataFrame) -> DataFrame:
        joined = batch_df.join(recs, "user_id")
        return joined.select(
            "request_id", "rank", "user_id", "item_id", "source", "confidence"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession), spilled(
            batch_df, "batch"
        ) as batch_requests:
            bucket_recs = all_recs.filter(
                affected_buckets_filter(batch_requests, "user_id")
            )
            # A large batch hits every bucket, so also filter by user to avoid a full-table shuffle.
            user_recs = filter_by_users(bucket_recs, distinct_user_ids(batch_requests))
            add_once(answers, join_recommendations(batch_requests, user_recs), batch_id)

    drain(requests.dropDuplicates(["request_id"]), output, "append", process_batch)
    return answers.read_or_empty(join_recommendations(requests, all_recs).schema)
