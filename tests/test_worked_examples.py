"""Test operators on small inputs with hand-calculated expected results."""

import pytest
from pyspark.sql.functions import col

from reviewrec.operators import (
    neighbours,
    ratings,
    sentiment,
    tfidf,
    titles,
)
from reviewrec.operators.ratings import PAIR
from reviewrec.runtime import BROADCAST_SETTING
from tests.comparison import assert_same_rows

POINT_SCHEMA = "user_id string, item_id string, rating double, polarity double, subjectivity double"


@pytest.fixture(scope="module")
def reviews(spark):
    # All users and reviews are synthetic.
    return spark.createDataFrame(
        [
            (1, "B", "Bo", "y", 5.0, "Good ring", "very good"),
            (2, "A", "Al", "z", 4.0, "good good bolt", "good"),
            (3, "A", "Alex", "z", 2.0, "Poor bolt", "not good"),
            (4, "A", "Al", "y", 5.0, "A ring", "very excellent"),
            (5, "C", None, "x", 1.0, None, "terrible and slow"),
            (6, "B", "Bo", "x", 3.0, "Café ring", None),
            (7, None, None, "x", 2.0, "poor ring", "Not... VERY good; very not good"),
        ],
        "review_id long, user_id string, user_name string, item_id string, rating double, "
        "summary string, review_text string",
    )


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(
        [
            ("terrible", "word", -1.0, 1.0, None),
            ("slow", "word", -0.3, 0.4, None),
            ("good", "word", 0.6, 0.6, None),
            ("excellent", "word", 0.9, 1.0, None),
            ("very", "intensifier", None, None, 1.25),
            ("not", "negator", None, None, None),
        ],
        "term string, kind string, polarity double, subjectivity double, intensity double",
    )


@pytest.fixture(params=["inline", "joined"])
def either_lookup(request, settings):
    if request.param == "joined":
        settings({BROADCAST_SETTING: "0"})


def test_sentiment_applies_intensifiers_and_negators(reviews, lexicon, either_lookup):
    sentiment_df = sentiment.review_sentiment(reviews, lexicon)
    assert_same_rows(
        sentiment_df.select("review_id", "polarity", "subjectivity", "opinion_words"),
        [
            (1, 0.75, 0.75, 1),
            (2, 0.6, 0.6, 1),
            (3, -0.3, 0.6, 1),
            (4, 1.0, 1.0, 1),
            (5, -0.65, 0.7, 2),
            (6, 0.0, 0.0, 0),
            (7, (-0.375 - 0.3) / 2, (0.75 + 0.6) / 2, 2),
        ],
    )


def test_tfidf_counts_reviews_without_terms(reviews, either_lookup):
    weights_df = tfidf.summary_tfidf(reviews.select("review_id", "summary"))
    assert_same_rows(
        weights_df.filter("review_id IN (2, 4, 5, 6)"),
        [
            (2, "good", 0.894427),
            (2, "bolt", 0.447214),
            (4, "ring", 1.0),
            (6, "café", 0.851417),
            (6, "ring", 0.524489),
        ],
        1e-6,
    )


def test_standardize_uses_unit_stddev_for_constant_term(spark):
    weights_df = spark.createDataFrame(
        [(1, "all", 0.6), (2, "all", 0.6), (1, "one", 0.8)],
        ["review_id", "term", "weight"],
    )
    expected = [(1, "all", 0.0, -0.6), (2, "all", 0.0, -0.6), (1, "one", 1.0, -1.0)]
    assert_same_rows(tfidf.standardize(weights_df, 2).drop("weight"), expected)


def test_pair_means_infers_columns_from_schema(reviews):
    extended_df = reviews.withColumn("price.paid", col("review_id").cast("short"))
    means_df = ratings.pair_means(extended_df)
    assert means_df.columns == [*PAIR, "rating", "price.paid"]
    assert_same_rows(means_df.filter("item_id = 'z'"), [("A", "z", 3.0, 2.5)])


def test_title_lookup_handles_duplicate_untitled_and_unmatched_items(spark):
    item_ids_df = spark.createDataFrame(
        [("twice",), ("untitled",), ("unlisted",)], ["item_id"]
    )
    items_df = spark.createDataFrame([("twice", "B"), ("twice", "A"), ("untitled", "")])
    items_df = items_df.toDF("item_id", "title")
    assert_same_rows(
        titles.with_item_titles(item_ids_df, items_df),
        [
            ("twice", "A", True),
            ("twice", "B", True),
            ("untitled", None, True),
            ("unlisted", "unlisted", False),
        ],
    )
    expected_titles = [
        ("twice", "A"),
        ("untitled", "untitled"),
        ("unlisted", "unlisted"),
    ]
    assert_same_rows(titles.with_display_title(item_ids_df, items_df), expected_titles)


class TestListsOfOneUser:
    @pytest.fixture
    def vectors(self, spark):
        rows = {
            "A": "1234",
            "B": "2468",
            "C": "1324",
            "D": "2143",
            "E": "4321",
            "F": "5555",
        }
        rows = [
            (user, [float(digit) for digit in digits]) for user, digits in rows.items()
        ]
        return spark.createDataFrame(rows, ["user_id", "features"])

    def test_similarity(self, spark, vectors):
        pairs_df = spark.createDataFrame(
            [("A", u) for u in "ABCDEF"], ["user_id", "neighbour_id"]
        )
        expected = zip("AAAAAA", "ABCDEF", [1.0, 1.0, 0.8, 0.6, -1.0, None])
        assert_same_rows(
            neighbours.add_user_similarity(vectors, pairs_df), list(expected)
        )
