"""Lexicon-based sentiment scoring with intensifiers and negation.

Every opinion word contributes its polarity and subjectivity. An intensifier directly before it
scales both. A negator directly before the word, or before that intensifier, negates and halves the
polarity. A review's score is the mean of its contributions, or zero if it has no opinion words.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform

from reviewrec.functions.text import tokenize_words
from reviewrec.runtime import inline_lookup, prepare_lookup

NEGATION_FACTOR = -0.5

_LEXICON_ENTRY_EXPR = """struct(
    kind,
    coalesce(polarity, 0) AS polarity,
    coalesce(subjectivity, 0) AS subjectivity,
    coalesce(intensity, 1) AS intensity
) AS entry"""


def _word_sentiment_sql(
    entry: str, prev_entry: str, second_prev_entry: str
) -> tuple[str, str]:
    """Build SQL for a word's polarity and subjectivity, given the two preceding tokens' entries."""
    is_intensified = f"{prev_entry}.kind = 'intensifier'"
    is_negated = f"{prev_entry}.kind = 'negator' OR ({is_intensified} AND {second_prev_entry}.kind = 'negator')"
    intensity_factor = f"if({is_intensified}, {prev_entry}.intensity, 1D)"
    negation_factor = f"if({is_negated}, {NEGATION_FACTOR}D, 1D)"
    return (
        f"greatest(-1D, least(1D, {entry}.polarity * {intensity_factor})) * {negation_factor}",
        f"greatest(0D, least(1D, {entry}.subjectivity * {intensity_factor}))",
    )


def _sums_struct_sql(polarity: str, subjectivity: str, word_count: str) -> str:
    return f"struct({polarity} AS polarity, {subjectivity} AS subjectivity, {word_count} AS words)"


def _sum_sentiment_inline(
    reviews: DataFrame, entry_of: Callable[[Column], Column]
) -> DataFrame:
    polarity, subjectivity = _word_sentiment_sql(
        "found[at]", "get(found, at - 1)", "get(found, at - 2)"
    )
    merge_expr = _sums_struct_sql(
        f"s.polarity + {polarity}", f"s.subjectivity + {subjectivity}", "s.words + 1"
    )
    word_indices = "array_compact(transform(found, (entry, at) -> if(entry.kind = 'word', at, NULL)))"
    sums_expr = f"aggregate({word_indices}, {_sums_struct_sql('0D', '0D', '0')}, (s, at) -> {merge_expr})"
    # The outer lambda binds the entries once per row, wherever the optimizer moves the expression.
    return (
        reviews.withColumn(
            "_entries", transform(tokenize_words("review_text"), entry_of)
        )
        .selectExpr(
            "*", f"transform(array(_entries), found -> {sums_expr})[0] AS _sums"
        )
        .drop("_entries")
    )


def _sum_sentiment_by_join(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    tokens = (
        reviews.select("review_id", tokenize_words("review_text").alias("words"))
        .selectExpr("*", "posexplode_outer(words) AS (at, term)")
        .selectExpr(
            "review_id",
            "term",
            "get(words, at - 1) AS one",
            "get(words, at - 2) AS two",
        )
    )
    modifiers = entries.filter("entry.kind != 'word'")
    polarity, subjectivity = _word_sentiment_sql("entry", "previous", "earlier")
    review_sums = (
        tokens.join(entries.filter("entry.kind = 'word'"), "term")
        .join(modifiers.toDF("one", "previous"), "one", "left")
        .join(modifiers.toDF("two", "earlier"), "two", "left")
        .groupBy("review_id")
        .agg(
            expr(
                _sums_struct_sql(
                    f"sum({polarity})", f"sum({subjectivity})", "int(count(*))"
                )
            )
        )
    )
    joined = reviews.join(review_sums.toDF("review_id", "_sums"), "review_id", "left")
    return joined.withColumn(
        "_sums", expr(f"coalesce(_sums, {_sums_struct_sql('0D', '0D', '0')})")
    )


def make_sentiment_scorer(lexicon: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Prepare the lexicon once and return a `review_sentiment` scorer to reuse across batches."""
    entries = lexicon.selectExpr("term", _LEXICON_ENTRY_EXPR)
    if lookup_entry := inline_lookup(entries):
        with_sums = partial(_sum_sentiment_inline, entry_of=lookup_entry)
    else:
        with_sums = partial(_sum_sentiment_by_join, entries=prepare_lookup(entries))
    return lambda reviews: with_sums(reviews).selectExpr(
        "* EXCEPT (review_text, _sums)",
        "_sums.polarity / greatest(_sums.words, 1) AS polarity",
        "_sums.subjectivity / greatest(_sums.words, 1) AS subjectivity",
        "_sums.words AS opinion_words",
    )


def review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``review_text`` with ``polarity``, ``subjectivity`` and ``opinion_words``.

    A typical lexicon is small enough to inline in the expression, which avoids a shuffle. A
    larger one is joined to the tokens, which requires a ``review_id`` column.
    """
    return make_sentiment_scorer(lexicon)(reviews)
