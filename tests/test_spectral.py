"""Stress-test the distributed eigensolver and the decompositions built on it, such as PCA."""

import numpy as np
import pytest

from reviewrec.functions.arrays import from_lists
from reviewrec.operators import tfidf
from reviewrec.plans import text as text_jobs
from reviewrec.runtime import BROADCAST_SETTING
from tests import brute_force

CELL_SCHEMA = "user_id string, item_id string, rating double, polarity double, subjectivity double"


def summaries_of(spark, texts: list) -> tfidf.Corpus:
    reviews_df = spark.createDataFrame(
        list(enumerate(texts)), "review_id long, summary string"
    )
    return tfidf.build_tfidf_corpus(reviews_df)


def generate_random_texts() -> list:
    rng = np.random.default_rng(4)
    words = [f"w{n}" for n in range(40)]
    return [
        None,
        "",
        *[" ".join(rng.choice(words, rng.integers(1, 6))) for _ in range(300)],
    ]


def test_pca_handles_large_vocabulary_with_default_settings(spark):
    word_ids = np.random.default_rng(1).integers(5100, size=(6000, 5))
    texts = [" ".join(f"w{word_id}" for word_id in row) for row in word_ids]
    reviews_df = spark.createDataFrame(
        [(review_id, "u", "i", 5.0, text) for review_id, text in enumerate(texts)],
        "review_id long, user_id string, item_id string, rating double, summary string",
    )
    actual = (
        text_jobs.summary_pca_axes(spark, {"reviews": reviews_df})
        .toArrow()
        .sort_by("axis")
    )
    axes = from_lists(actual["loadings"])
    variance_ratios = actual["variance_share"].to_numpy()

    terms, matrix = brute_force.tfidf_matrix(texts)
    correlation = np.corrcoef(matrix.T)
    expected = np.linalg.eigvalsh(correlation)[::-1] / len(terms)
    assert len(terms) > 5000 and len(axes) == np.argmax(expected.cumsum() > 0.8) + 1
    np.testing.assert_allclose(variance_ratios, expected[: len(axes)])
    assert (
        np.abs(axes @ correlation - len(terms) * variance_ratios[:, None] * axes).max()
        < 1e-9
    )
    assert np.abs(axes @ axes.T - np.eye(len(axes))).max() < 1e-9
