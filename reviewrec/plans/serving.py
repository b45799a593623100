"""Jobs that serve recommendations from review profiles and from the two stored models.

Requested user ids are matched exactly. An id that is missing from every model returns no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reviewrec.operators import (
    neighbours,
    points,
    profiles,
    ranking,
    ratings,
    tfidf,
    titles,
)
from reviewrec.operators.ratings import PAIR
from reviewrec.plans.similarity import factor_neighbours, profile_vectors
from reviewrec.runtime import run_in_parallel, materialize
from reviewrec.sources import csv_files
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Inputs, Tables

RECOMMENDATION_COLUMNS = ("user_id", "rank", "item_id", "confidence")


def neighbour_ratings(tables: Tables, *neighbour_dfs: DataFrame) -> DataFrame:
    """Return the pair ratings of users who appear as a neighbour in any of ``neighbour_dfs``."""
    neighbour_ids = reduce(
        DataFrame.union, [df.select("neighbour_id") for df in neighbour_dfs]
    )
    users = ratings.distinct_user_ids(neighbour_ids.toDF("user_id"))
    return ratings.rated_pairs(ratings.filter_by_users(tables.ratings(), users))


def _neighbour_recommendations(
    tables: Tables, user_neighbours: DataFrame, below: float | None = None
) -> DataFrame:
    user_neighbours = materialize(user_neighbours)
    rated_pairs = neighbour_ratings(tables, user_neighbours)
    return ranking.recommend_from_neighbours(
        user_neighbours, rated_pairs, below=below
    ).select(*RECOMMENDATION_COLUMNS)


def profile_recommendations(
    tables: Tables, vectors: DataFrame, targets: DataFrame | None
) -> DataFrame:
    """Return each target's top 30 items rated by profile neighbours, below the confidence cap."""
    user_neighbours = neighbours.find_profile_neighbours(vectors, targets)
    return _neighbour_recommendations(
        tables, user_neighbours, ranking.PROFILE_CONFIDENCE_CAP
    )


def factor_recommendations(
    tables: Tables, factors: DataFrame, targets: DataFrame | None
) -> DataFrame:
    """Return each target's top 30 items rated by their neighbours in a latent factor space."""
    return _neighbour_recommendations(
        tables, neighbours.find_latent_neighbours(factors, targets)
    )


def predicted_score_candidates(
    scores: DataFrame, targets: DataFrame | None
) -> DataFrame:
    """Convert all predicted scores for the target users to unranked confidence values."""
    return ranking.to_confidence(ratings.filter_by_users(scores, targets))


def stored_model_candidates(
    tables: Tables, targets: DataFrame | None = None
) -> DataFrame:
    """Combine the stored scores (source 'als') with stored-factor recommendations ('tensor')."""
    return ranking.blend_recommendations(
        {
            "als": predicted_score_candidates(tables.scores(), targets),
            "tensor": _neighbour_recommendations(
                tables, factor_neighbours(tables, targets)
            ),
        }
    )


def stored_model_recommendations(
    tables: Tables, targets: DataFrame | None = None
) -> DataFrame:
    """Return each target's top 30 recommendations from `stored_model_candidates`."""
    return ranking.top_items(stored_model_candidates(tables, targets))


def recommend_by_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend items rated by each requester's 30 nearest neighbours by review profile."""
    tables = Tables(spark, inputs)
    return profile_recommendations(tables, profile_vectors(tables), tables.requesters())


def recommend_by_term_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend from neighbours by summary TF-IDF and rating, without PCA or sentiment."""
    tables = Tables(spark, inputs)
    corpus = tfidf.build_tfidf_corpus(tables.texts("summary"))
    term_profiles = profiles.user_term_profiles(corpus.vectors, ["rating"])
    sparse_points = points.build_sparse_points(
        term_profiles, corpus.vocabulary.frequencies, tables.requesters()
    )
    user_neighbours = neighbours.find_nearest_neighbours(sparse_points)
    return _neighbour_recommendations(
        tables, user_neighbours, ranking.PROFILE_CONFIDENCE_CAP
    )


def recommend_from_stored_scores(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Rank all of each requester's stored predictions, served from the ``scores_csv`` export."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    export_dir = output.export("scores_csv", csv_files.write_scores, tables.scores())
    scores = csv_files.read_scores(spark, export_dir)
    return ranking.rank_scores(ratings.filter_by_users(scores, tables.requesters()))


def recommend_from_stored_factors(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Recommend items rated by each requester's neighbours, using the ``factors_csv`` export."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    size_row = tables.factors().select(size("features")).first()
    wide_factors = csv_files.factor_columns(
        tables.factors(), size_row[0] if size_row else 0
    )
    export_dir = output.export(
        "factors_csv", csv_files.write_user_factors, wide_factors
    )
    factors = csv_files.factor_vectors(csv_files.read_user_factors(spark, export_dir))
    return factor_recommendations(tables, factors, tables.requesters())


def neighbour_candidates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise the candidate items from each stored-factor neighbour to explain recommendations.

    Returns one row per requester and neighbour with their similarity, the number of items the
    neighbour rated, and the mean and maximum confidence of those items.
    """
    tables = Tables(spark, inputs)
    user_neighbours = materialize(factor_neighbours(tables, tables.requesters()))
    return ranking.summarize_candidates(
        user_neighbours, neighbour_ratings(tables, user_neighbours)
    )


def blend_stored_lists(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Precompute every user's blended top 30 from the two stored models as ``stored_lists``."""
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    return output.store("stored_lists", stored_model_recommendations(tables))


def recommend_unseen_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Recommend the top 30 distinct items each requester has not reviewed, with display titles."""
    tables = Tables(spark, inputs)
    targets = tables.requesters()
    reviewed_pairs = tables.select("reviews", *PAIR)
    seen_pairs, user_neighbours, als_candidates = run_in_parallel(
        spark,
        lambda: materialize(
            ratings.filter_by_users(reviewed_pairs, targets).distinct()
        ),
        lambda: materialize(factor_neighbours(tables, targets)),
        lambda: ranking.deduplicate_items(
            predicted_score_candidates(tables.scores(), targets)
        ),
    )
    rated_pairs = neighbour_ratings(tables, user_neighbours)
    candidates = ranking.blend_recommendations(
        {
            "als": als_candidates.join(seen_pairs, PAIR, "left_anti"),
            "tensor": ranking.to_confidence(
                ranking.unseen_candidates(user_neighbours, rated_pairs, seen_pairs)
            ),
        }
    )
    top_items = ranking.top_items(ranking.deduplicate_items(candidates))
    items_with_titles = titles.with_display_title(top_items, tables.items())
    return items_with_titles.select(
        "user_id", "rank", "item_id", "title", "source", "confidence"
    )
