"""Jobs that compute user-to-user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, when

from reviewrec.operators import lookalikes, neighbours, profiles
from reviewrec.operators.ratings import filter_by_users
from reviewrec.plans.text import reviews_with_sentiment
from reviewrec.runtime import run_in_parallel
from reviewrec.sources.tables import Inputs, Tables

_MATCH_COLUMNS = ("user_id", "neighbour_id", "similarity", "rank")


def profile_vectors(tables: Tables) -> DataFrame:
    """Return (user_id, features) from the ``profiles`` input, or fit profiles if it is absent."""
    if tables.has("profiles"):
        return profiles.profile_vectors(tables.select("profiles"))
    return profiles.profile_vectors(
        profiles.user_profiles(reviews_with_sentiment(tables, "summary"))
    )


def factor_neighbours(tables: Tables, targets: DataFrame | None = None) -> DataFrame:
    """Return the targets' stored-factor neighbours, using the precomputed table if provided."""
    if tables.has("factor_neighbours"):
        return filter_by_users(tables.select("factor_neighbours"), targets)
    return neighbours.find_latent_neighbours(tables.factors(), targets)


def profile_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each user's 30 nearest neighbours by review profile using exact search."""
    return neighbours.find_profile_neighbours(profile_vectors(Tables(spark, inputs)))


def latent_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each user's 30 neighbours in the stored factor space using exact search.

    Pass the result to other jobs as the ``factor_neighbours`` input to avoid repeating the search.
    """
    return neighbours.find_latent_neighbours(Tables(spark, inputs).factors())


def approx_profile_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each user's 30 approximate nearest neighbours by profile, with far fewer comparisons."""
    user_neighbours = neighbours.find_approximate_neighbours(
        profile_vectors(Tables(spark, inputs))
    )
    return user_neighbours.select(*_MATCH_COLUMNS)


def approx_latent_neighbours(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find each user's 30 approximate stored-factor neighbours, excluding near-duplicates."""
    factors = Tables(spark, inputs).factors()
    user_neighbours = neighbours.find_approximate_neighbours(
        factors, below=neighbours.NEAR_IDENTICAL_THRESHOLD
    )
    return user_neighbours.select(*_MATCH_COLUMNS)


def neighbour_profile_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check whether each user's stored-factor neighbours also have similar review profiles.

    Returns the mean factor similarity and mean profile similarity over the ``neighbours`` present
    in both models. A large gap suggests that the user's stored factors are stale.
    """
    tables = Tables(spark, inputs)
    user_neighbours, vectors = run_in_parallel(
        spark,
        lambda: factor_neighbours(tables),
        lambda: profile_vectors(tables),
    )
    return (
        neighbours.add_user_similarity(
            vectors, user_neighbours.withColumnRenamed("similarity", "stored")
        )
        .groupBy("user_id")
        .agg(
            count("similarity").alias("neighbours"),
            avg(when(isnotnull("similarity"), col("stored"))).alias(
                "factor_similarity"
            ),
            avg("similarity").alias("profile_similarity"),
        )
        .filter(col("neighbours") > 0)
    )


def near_identical_users(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the user pairs whose stored factors are too similar to qualify as neighbours."""
    return lookalikes.find_near_identical_pairs(Tables(spark, inputs).factors())


def near_identical_user_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Group users with near-identical factors to find likely duplicate or coordinated accounts."""
    return lookalikes.find_near_identical_groups(Tables(spark, inputs).factors())
