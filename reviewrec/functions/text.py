"""Tokenisers, as JVM expressions over whole texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from reviewrec.functions.expressions import as_column, bind_once

# A term has two or more letters, numbers or underscores; a word may also hold apostrophes.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
WORD_PATTERN = r"[\p{L}\p{N}_']+"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def terms(text: Column | str) -> Column:
    """The lower-cased TF-IDF terms of ``text`` in order; empty for null."""
    return _extract_matches(text, TERM_PATTERN)


def tokenize_words(text: Column | str) -> Column:
    """The lower-cased sentiment tokens of ``text`` in order; empty for null."""
    return _extract_matches(text, WORD_PATTERN)


def term_counts(text: Column | str) -> Column:
    """An array of (term, occurrences), counted within the row so that no shuffle is needed."""

    def runs(ordered: Column) -> Column:
        ends = array_compact(
            transform(
                ordered,
                lambda term, at: when(~term.eqNullSafe(get(ordered, at + 1)), at),
            )
        )
        return bind_once(
            ends, lambda bound: transform(bound, lambda end, n: run(ordered, bound, n))
        )

    def run(ordered: Column, ends: Column, n: Column) -> Column:
        length = ends[n] - coalesce(get(ends, n - 1), lit(-1))
        return struct(ordered[ends[n]].alias("term"), length.alias("occurrences"))

    return bind_once(sort_array(terms(text)), runs)


def is_blank(text: Column | str) -> Column:
    """True if ``text`` is null or has no letter or number."""
    return ~coalesce(as_column(text).rlike(r"[\p{L}\p{N}]"), lit(False))
