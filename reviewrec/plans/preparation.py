"""Jobs that transform raw reviews into model training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from reviewrec.operators import audit, dictionaries, ratings
from reviewrec.operators.numbering import select_first_n_rows
from reviewrec.operators.ratings import PAIR
from reviewrec.runtime import materialize, spread
from reviewrec.sources import csv_files
from reviewrec.sources.coded_exports import EncodedExport
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Inputs, Tables

WORKING_SET_SIZES = (1_000, 10_000, 100_000)


def pair_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate reviews into one mean rating per user-item pair."""
    return ratings.pair_ratings(Tables(spark, inputs).ratings())


def pair_means(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Average every numeric review column per user-item pair."""
    return ratings.pair_means(Tables(spark, inputs).whole("reviews", *PAIR))


def user_names(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each user's display name, taken from their first review."""
    return ratings.user_names(Tables(spark, inputs).names())


def split_ratings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deterministically split the rated pairs 70/30 into training and held-out sets."""
    return ratings.split_ratings(ratings.rated_pairs(Tables(spark, inputs).ratings()))


def first_reviews(
    spark: SparkSession, inputs: Inputs, sizes: Sequence[int] = WORKING_SET_SIZES
) -> DataFrame:
    """Select nested subsets of the earliest reviews, for trying a model on less data.

    ``prefix`` is the size of the smallest subset that contains the review.
    """
    reviews = Tables(spark, inputs).select("reviews", "review_id", *PAIR, "rating")
    prefix = coalesce(*[when(col("position") <= size, size) for size in sorted(sizes)])
    return select_first_n_rows(reviews, max(sizes)).select(
        "review_id", "position", prefix.alias("prefix"), *PAIR, "rating"
    )


def id_dictionaries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Map users and items to the dense integer ids required for model training."""
    return dictionaries.id_dictionaries(Tables(spark, inputs).select("reviews", *PAIR))


def export_encoded_ratings(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the pair ratings as integer-encoded CSV, along with their id dictionaries.

    Writes both as one version of ``encoded_ratings`` and returns the ratings read back from it.
    """
    table = Output(spark, output_dir).table("encoded_ratings")
    pairs = materialize(ratings.pair_ratings(Tables(spark, inputs).ratings()))
    id_mappings = dictionaries.Codes(dictionaries.id_dictionaries(pairs))
    export = EncodedExport.publish(table, id_mappings, csv_files.write_ratings, pairs)
    return csv_files.read_ratings(spark, export.files)


def export_reviews(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Export the reviews as CSV files in arrival order, for tools that read the exchange format.

    Writes ``reviews_csv`` and reads it back. In the result, ``review_id`` is the record position.
    """
    columns = [name for name, _ in csv_files.REVIEW_LAYOUT.values()]
    reviews = Tables(spark, inputs).select("reviews", "review_id", *columns)
    export_dir = Output(spark, output_dir).export(
        "reviews_csv", csv_files.write_reviews, reviews
    )
    return csv_files.read_reviews(spark, export_dir)


def audit_reviews(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Count the reviews that training would drop, merge or misread, by data quality problem.

    Writes the id and problems of each affected review to ``flagged_reviews``.
    """
    tables = Tables(spark, inputs)
    output = Output(spark, output_dir)
    reviews = tables.whole(
        "reviews", "review_id", *PAIR, "rating", "summary", "review_text"
    )
    problems = audit.flag_review_problems(spread(reviews, "review_id"), tables.items())
    flagged_reviews = output.store(
        "flagged_reviews", problems.filter(F.size("problems") > 0)
    )
    return audit.count_problems(flagged_reviews, reviews.count())
