"""L2-normalized TF-IDF with smoothed IDF, and its standardization. All outputs stay sparse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline_outer,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from reviewrec.functions.expressions import bind_once
from reviewrec.functions.text import term_counts, terms
from reviewrec.functions.vectors import norm
from reviewrec.runtime import inline_lookup, prepare_lookup, materialize, measure

# Differences between a term's weights below this threshold are floating-point noise.
ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Vocabulary:
    """Document ``frequencies`` as (term, frequency) rows, and the total number of ``documents``."""

    frequencies: DataFrame
    documents: int

    def to_table(self) -> DataFrame:
        """Return the vocabulary in its storage schema: (term, frequency, documents)."""
        return self.frequencies.withColumn(
            "documents", lit(self.documents).cast("long")
        )

    @staticmethod
    def from_table(table: DataFrame) -> Vocabulary:
        first_row = table.first()
        return Vocabulary(
            table.drop("documents"), first_row["documents"] if first_row else 0
        )

    def rarities(self) -> DataFrame:
        """Return each term's smoothed inverse document frequency (IDF) as (term, rarity)."""
        idf_expr = f"ln({1 + self.documents} / (1 + frequency)) + 1 AS rarity"
        return self.frequencies.selectExpr("term", idf_expr)


def fit_vocabulary(documents: DataFrame, text_col: str) -> Vocabulary:
    """Compute the document frequency of each term in ``text_col``."""
    # Add an empty sentinel term to every document, so the same pass also counts the documents.
    exploded_terms = explode(array_union(terms(text_col), array(lit("")))).alias("term")
    counts = (
        documents.select(exploded_terms)
        .groupBy("term")
        .agg(count("*").alias("frequency"))
    )
    counts, metrics = measure(counts, documents=F.max("frequency"))
    return Vocabulary(counts.filter("term != ''"), metrics["documents"] or 0)


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(entries: Column, l2_norm: Column) -> Column:
        return transform(
            entries, lambda entry: entry.withField("weight", entry["weight"] / l2_norm)
        )

    return bind_once(
        vector,
        lambda entries: bind_once(
            norm(entries["weight"]), partial(divide_by_norm, entries)
        ),
    )


def _term_vectors_inline(
    documents: DataFrame, text_col: str, lookup_idf: Callable
) -> DataFrame:
    def apply_idf(entry: Column) -> Column:
        weight = entry["occurrences"] * lookup_idf(entry["term"])
        return struct(entry["term"].alias("term"), weight.alias("weight"))

    known_terms = F.filter(
        transform(term_counts(text_col), apply_idf),
        lambda entry: entry["weight"].isNotNull(),
    )
    return documents.withColumn("terms", _l2_normalize(known_terms)).drop(text_col)


def _raw_weights(
    documents: DataFrame, text_col: str, vocabulary: Vocabulary, how: str
) -> DataFrame:
    passthrough_cols = [name for name in documents.columns if name != text_col]
    return (
        documents.select(*passthrough_cols, inline_outer(term_counts(text_col)))
        .join(prepare_lookup(vocabulary.rarities()), "term", how)
        .select(*passthrough_cols, "term", expr("occurrences * rarity AS weight"))
    )


def term_weights(
    documents: DataFrame,
    text_col: str,
    vocabulary: Vocabulary,
    key_cols: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Return one row per document and known term, replacing the text with ``term`` and ``weight``.

    A small vocabulary is looked up inline to avoid a shuffle; a large one is joined.
    """
    if lookup_idf := inline_lookup(vocabulary.rarities()):
        vectors = _term_vectors_inline(documents, text_col, lookup_idf)
        return vectors.selectExpr("* EXCEPT (terms)", "inline_outer(terms)").dropna(
            subset="term"
        )
    l2_norm = sqrt(
        F.sum(col("weight") * col("weight")).over(Window.partitionBy(*key_cols))
    )
    raw_weights = _raw_weights(documents, text_col, vocabulary, "inner")
    return raw_weights.withColumn("weight", col("weight") / l2_norm)


def term_vectors(
    documents: DataFrame, text_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return one row per document, replacing the text with ``terms``, an array of (term, weight).

    The remaining columns must uniquely identify each document.
    """
    if lookup_idf := inline_lookup(vocabulary.rarities()):
        return _term_vectors_inline(documents, text_col, lookup_idf)
    known_entry = when(col("weight").isNotNull(), struct("term", "weight"))
    return (
        _raw_weights(documents, text_col, vocabulary, "left")
        .groupBy([name for name in documents.columns if name != text_col])
        .agg(_l2_normalize(collect_list(known_entry)).alias("terms"))
    )


def summary_tfidf(reviews: DataFrame) -> DataFrame:
    """Return `term_weights` for the summaries, with the vocabulary fitted on the same reviews."""
    return term_weights(reviews, "summary", fit_vocabulary(reviews, "summary"))


@dataclass(frozen=True)
class Corpus:
    """The `term_vectors` of reviews and their vocabulary, materialized once for reuse."""

    vectors: DataFrame
    vocabulary: Vocabulary

    @property
    def documents(self) -> int:
        return self.vocabulary.documents

    def weights(self) -> DataFrame:
        return self.vectors.selectExpr("review_id", "inline(terms)")


def build_tfidf_corpus(reviews: DataFrame, text_col: str = "summary") -> Corpus:
    """Fit the vocabulary on all ``reviews`` and vectorize them, preserving the other columns."""
    vocabulary = fit_vocabulary(reviews, text_col)
    return Corpus(materialize(term_vectors(reviews, text_col, vocabulary)), vocabulary)


def term_moments(weights: DataFrame, num_documents: int) -> DataFrame:
    """Return (term, mean, deviation, varies) over all documents, treating absent terms as 0.

    ``deviation`` is the population standard deviation, or 1 for a term with zero variance.
    """
    weight = col("weight")
    doc_fraction = count("*") / max(num_documents, 1)
    # Law of total variance: variance within present weights plus that between present and absent.
    variance = (
        doc_fraction * var_pop(weight)
        + doc_fraction * (1 - doc_fraction) * avg(weight) ** 2
    )
    has_variance = (count("*") < num_documents) | (
        F.max(weight) - F.min(weight) > ZERO_VARIANCE_TOLERANCE
    )
    return weights.groupBy("term").agg(
        (doc_fraction * avg(weight)).alias("mean"),
        when(has_variance, sqrt(variance)).otherwise(1.0).alias("deviation"),
        has_variance.alias("varies"),
    )


def standardize(weights: DataFrame, num_documents: int) -> DataFrame:
    """Add z-scores: ``scaled`` for the weight, ``absent_scaled`` for documents without the term."""
    return weights.join(
        prepare_lookup(term_moments(weights, num_documents)), "term"
    ).select(
        *weights.columns,
        ((col("weight") - col("mean")) / col("deviation")).alias("scaled"),
        (-col("mean") / col("deviation")).alias("absent_scaled"),
    )
