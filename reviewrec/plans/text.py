"""Jobs that extract features from review text: sentiment, TF-IDF and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewrec.operators import audit, pca, profiles, sentiment, tfidf
from reviewrec.operators.ratings import PAIR
from reviewrec.runtime import run_in_parallel
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Inputs, Tables

REVIEW_TEXT_COMPONENTS = 20


def reviews_with_sentiment(tables: Tables, *columns: str) -> DataFrame:
    """Return each review's ids, rating and sentiment scores, plus the given columns."""
    return sentiment.review_sentiment(
        tables.texts(*columns, "review_text"), tables.lexicon()
    )


def review_sentiment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score the polarity and subjectivity of every review body using the lexicon."""
    scored_reviews = reviews_with_sentiment(Tables(spark, inputs))
    return scored_reviews.select(
        "review_id", "polarity", "subjectivity", "opinion_words"
    )


def rating_sentiment_mismatch(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Flag the reviews whose rating contradicts the sentiment of their text."""
    mismatches = audit.find_sentiment_mismatches(
        reviews_with_sentiment(Tables(spark, inputs))
    )
    return mismatches.select("review_id", *PAIR, "rating", "polarity", "kind")


def _build_corpus(tables: Tables, text: str) -> tfidf.Corpus:
    return tfidf.build_tfidf_corpus(tables.texts(text).select("review_id", text), text)


def summary_tfidf(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for every summary."""
    reviews = Tables(spark, inputs).texts("summary")
    return tfidf.summary_tfidf(reviews.select("review_id", "summary"))


def standardize_term_weights(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Scale each summary term to zero mean and unit variance over all reviews, in sparse form."""
    corpus = _build_corpus(Tables(spark, inputs), "summary")
    return tfidf.standardize(corpus.weights(), corpus.documents).drop("weight")


def summary_pca_axes(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Fit the principal axes that explain 80% of the variance in the summary term weights.

    Writes ``vocabulary``, ``term_loadings`` (one row per term) and ``axes`` (one row per axis).
    """
    corpus = _build_corpus(Tables(spark, inputs), "summary")
    output = Output(spark, output_dir)
    axes = pca.fit_axes(corpus)
    return run_in_parallel(
        spark,
        lambda: output.store("axes", axes.by_axis()),
        lambda: output.store("term_loadings", axes.loadings),
        lambda: output.store("vocabulary", corpus.vocabulary.to_table()),
    )[0]


def review_text_pca_axes(
    spark: SparkSession, inputs: Inputs, count: int = REVIEW_TEXT_COMPONENTS
) -> DataFrame:
    """Fit the leading principal axes of the review bodies over their full vocabulary."""
    axes = pca.fit_leading_axes(
        _build_corpus(Tables(spark, inputs), "review_text"), count
    )
    term_count = lit(axes.terms).cast("long").alias("terms")
    return axes.by_axis().select("axis", term_count, "variance_share", "loadings")


def review_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each review's features: summary components, rating, polarity and subjectivity."""
    return profiles.review_features(
        reviews_with_sentiment(Tables(spark, inputs), "summary")
    )


def standardized_summary_components(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute centred, uncorrelated summary components per review for downstream models.

    `review_features` projects the raw TF-IDF weights; this projects the standardised weights.
    """
    corpus = _build_corpus(Tables(spark, inputs), "summary")
    return pca.standardized_pca_scores(corpus, pca.fit_axes(corpus))
