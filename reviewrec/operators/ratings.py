"""Aggregate reviews by user-item pair and split the pairs into training and holdout sets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    lit,
    md5,
    min_by,
    substring,
    when,
)
from pyspark.sql.types import NumericType

from reviewrec.functions.expressions import quoted
from reviewrec.runtime import prepare_lookup, measure

PAIR = ["user_id", "item_id"]
CHANNELS = ["rating", "polarity", "subjectivity"]

TRAIN_FRACTION = 0.7


def drop_null_ids(reviews: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return reviews.filter(col("user_id").isNotNull() & col("item_id").isNotNull())


def channel_means() -> list[Column]:
    return [avg(name).alias(name) for name in CHANNELS]


def pair_ratings(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating (null if unrated) and review count for each user-item pair."""
    return (
        drop_null_ids(reviews)
        .groupBy(PAIR)
        .agg(avg("rating").alias("rating"), count("*").alias("review_count"))
    )


def rated_pairs(reviews: DataFrame) -> DataFrame:
    """Return (user_id, item_id, rating) for the pairs that have a rating."""
    return pair_ratings(reviews.filter(col("rating").isNotNull())).drop("review_count")


def pair_means(reviews: DataFrame) -> DataFrame:
    """Average every numeric column except ``review_id`` for each user-item pair."""
    numeric_cols = [
        field.name
        for field in reviews.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in ("review_id", *PAIR)
    ]
    if not numeric_cols:
        return drop_null_ids(reviews).select(PAIR).distinct()
    return (
        drop_null_ids(reviews)
        .groupBy(PAIR)
        .agg(*[avg(quoted(c)).alias(c) for c in numeric_cols])
    )


def pair_features(scored_reviews: DataFrame) -> DataFrame:
    """Compute the mean rating, polarity and subjectivity, and review count, per user-item pair."""
    review_count = count("*").alias("review_count")
    return (
        drop_null_ids(scored_reviews).groupBy(PAIR).agg(*channel_means(), review_count)
    )


def user_names(reviews: DataFrame) -> DataFrame:
    """Return the user name (even if null) and review id from each user's first review."""
    return (
        reviews.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            min_by("user_name", "review_id").alias("user_name"),
            F.min("review_id").alias("first_review_id"),
        )
    )


def distinct_user_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids in ``df``, materialized for use as ``targets``."""
    return prepare_lookup(df.select("user_id").dropna().distinct())


def filter_by_users(df: DataFrame, targets: DataFrame | None) -> DataFrame:
    """Filter to the users in ``targets``, or return all rows if ``targets`` is None."""
    return df if targets is None else df.join(targets, "user_id", "left_semi")


def common_users(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids present in both DataFrames."""
    users = left.select("user_id", lit(1).alias("side")).union(
        right.select("user_id", lit(2))
    )
    return (
        users.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(bit_or("side").alias("sides"))
        .filter(col("sides") == 3)
        .select("user_id")
    )


def is_train_pair(train_fraction: float = TRAIN_FRACTION, seed: int = 0) -> Column:
    """Return a predicate that selects the training pairs.

    It hashes the seed and ids, so the split is independent of row order and partitioning.
    """
    digest = md5(concat_ws("|", lit(str(seed)), *PAIR))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") % 100 < round(
        100 * train_fraction
    )


def split_ratings(
    ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = 0
) -> DataFrame:
    """Add a ``split`` column set to 'train' or 'heldout'."""
    return ratings.withColumn(
        "split", when(is_train_pair(train_fraction, seed), "train").otherwise("heldout")
    )


@dataclass(frozen=True)
class TrainHoldoutSplit:
    """The materialized splits from `split_ratings`, with row counts and the mean training rating."""

    train: DataFrame
    heldout: DataFrame
    train_pairs: int
    heldout_pairs: int
    train_mean: float | None

    @staticmethod
    def of(
        ratings: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = 0
    ) -> TrainHoldoutSplit:
        is_train = col("split") == "train"
        labelled, metrics = measure(
            split_ratings(ratings, train_fraction, seed),
            train_pairs=count_if(is_train),
            heldout_pairs=count_if(~is_train),
            train_mean=avg(when(is_train, col("rating"))),
        )
        return TrainHoldoutSplit(
            *[
                labelled.filter(condition).drop("split")
                for condition in (is_train, ~is_train)
            ],
            **metrics,
        )
