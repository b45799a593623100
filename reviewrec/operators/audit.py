"""Data quality checks that flag raw reviews the models would drop, merge or misinterpret."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    lit,
    sha2,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from reviewrec.functions.expressions import quantize_score, prevent_inlining, quoted
from reviewrec.functions.text import is_blank
from reviewrec.operators.ratings import PAIR, drop_null_ids
from reviewrec.runtime import prepare_lookup, materialize

PROBLEMS = (
    "null_user",
    "null_item",
    "null_rating",
    "rating_range",
    "no_summary",
    "no_text",
    "repeated_pair",
    "resubmitted",
    "unlisted_item",
)

HIGH_RATING = 4
LOW_RATING = 2


def _content_digest(schema: StructType) -> Column:
    """Hash all columns but ``review_id`` with SHA-256 to find duplicates without shuffling text."""

    def to_canonical_string(field: StructField) -> Column:
        value = col(quoted(field.name))
        if isinstance(field.dataType, TimestampType):
            value = unix_micros(value)
        elif isinstance(field.dataType, DoubleType):
            value = value + 0.0
        return value.cast("string")

    values = array(
        [to_canonical_string(field) for field in schema if field.name != "review_id"]
    )
    return unhex(sha2(to_json(values), 256))


def flag_review_problems(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Return (review_id, problems) for every review, listing the checks in `PROBLEMS` it fails."""
    check_inputs = materialize(
        reviews.select(
            "review_id",
            *PAIR,
            "rating",
            is_blank("summary").alias("no_summary"),
            is_blank("review_text").alias("no_text"),
            _content_digest(reviews.schema).alias("digest"),
        )
    )

    def flag_first(df: DataFrame, key_cols: list[str], flag_col: str) -> DataFrame:
        """Flag the first review per key. Joining back on the unique review id avoids hot keys."""
        earliest = df.groupBy(key_cols).agg(F.min("review_id").alias("review_id"))
        return earliest.select("review_id", lit(True).alias(flag_col))

    listed_items = prepare_lookup(
        items.select("item_id", lit(True).alias("listed")).distinct()
    )
    flagged = (
        check_inputs.join(listed_items, "item_id", "left")
        .join(
            flag_first(drop_null_ids(check_inputs), PAIR, "first_of_pair"),
            "review_id",
            "left",
        )
        .join(flag_first(check_inputs, ["digest"], "original"), "review_id", "left")
    )
    has_user = col("user_id").isNotNull()
    has_item = col("item_id").isNotNull()
    checks = {
        "null_user": ~has_user,
        "null_item": ~has_item,
        "null_rating": col("rating").isNull(),
        "rating_range": ~col("rating").between(1, 5),
        "no_summary": col("no_summary"),
        "no_text": col("no_text"),
        "repeated_pair": has_user & has_item & col("first_of_pair").isNull(),
        "resubmitted": col("original").isNull(),
        "unlisted_item": has_item & col("listed").isNull(),
    }
    problems = array_compact(array([when(checks[name], name) for name in PROBLEMS]))
    return flagged.select("review_id", problems.alias("problems"))


def count_problems(flagged: DataFrame, total: int) -> DataFrame:
    """Return (problem, flagged, total) for each of `PROBLEMS`, including zero counts."""
    counts = flagged.agg(
        *[count_if(array_contains("problems", p)).alias(p) for p in PROBLEMS]
    )
    unpivoted = counts.unpivot([], list(PROBLEMS), "problem", "flagged")
    return unpivoted.withColumn("total", lit(total).cast("long"))


def find_sentiment_mismatches(scored: DataFrame) -> DataFrame:
    """Return reviews whose rating contradicts their polarity, with the ``kind`` of mismatch."""
    high = col("rating") >= HIGH_RATING
    low = col("rating") <= LOW_RATING
    polarity = quantize_score("polarity")
    kind = when(high, "high_rating_negative_text").otherwise("low_rating_positive_text")
    # This filter is pushed down to the scan, so reviews with neutral ratings are never scored.
    filtered = scored.filter(high | low).withColumn(
        "polarity", prevent_inlining(col("polarity"))
    )
    is_mismatch = when(high, polarity < 0).otherwise(polarity > 0)
    return filtered.filter(is_mismatch).withColumn("kind", kind)
