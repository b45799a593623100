"""Test reports on a small synthetic dataset with hand-calculated expected results."""

import math

import pytest

from reviewrec.plans import preparation
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def shop(spark) -> dict:
    """Return synthetic input DataFrames keyed by table name.

    Bob is Ann's only neighbour. The holdout set contains only Ann's pen and cup ratings.
    """
    tables = {
        "reviews": (
            [
                (1, "ann", "mug", 3.0, "fine", "works"),
                (2, "ann", "pen", 5.0, "!!", "good"),
                (3, "ann", "cup", 4.0, "ok", None),
                (4, "bob", "mug", 5.0, "ok", "good"),
                (5, "bob", "mug", 5.0, "ok", "good"),
                (6, "bob", "pen", 2.0, "ok", "poor"),
                (7, "bob", "pan", 4.0, None, "good"),
                (8, "bob", "pan", None, "ok", "again"),
                (9, None, "pan", 6.0, "ok", "good"),
                (10, "cy", None, 0.0, "ok", " "),
            ],
            ["review_id", "user_id", "item_id", "rating", "summary", "review_text"],
        ),
        "product_metadata": (
            [("mug", "A"), ("mug", "A2"), ("pen", "B")],
            ["item_id", "title"],
        ),
        "stored_scores": (
            [("ann", "mug", 1.5), ("cy", "mug", 4.0), ("bob", "vase", None)],
            ["user_id", "item_id", "score"],
        ),
        "stored_factors": (
            [("ann", 1.0, 2.0), ("bob", 3.0, 3.0)],
            ["user_id", "f0", "f1"],
        ),
        "factor_neighbours": (
            [("ann", 1, "bob", 0.5)],
            ["user_id", "rank", "neighbour_id", "similarity"],
        ),
        "recommendation_requests": (
            [(1, "ann"), (1, "ann"), (2, "bob"), (3, "cy"), (4, "Ann"), (5, None)],
            ["request_id", "user_id"],
        ),
    }
    return {name: spark.createDataFrame(*table) for name, table in tables.items()}


def test_audit_counts_data_quality_issues(spark, shop):
    issue_counts = {
        "null_user": 1,
        "null_item": 1,
        "null_rating": 1,
        "rating_range": 2,
        "no_summary": 2,
        "no_text": 2,
        "repeated_pair": 2,
        "resubmitted": 1,
        "unlisted_item": 4,
    }
    expected = [(issue, count, 10) for issue, count in issue_counts.items()]
    assert_same_rows(preparation.audit_reviews(spark, shop), expected)
