"""A unigram model with add-one (Laplace) smoothing, as a baseline for stronger language models."""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, zeroifnull

from reviewrec.llm.counts import count_tokens, sum_token_values
from reviewrec.llm.texts import Tokens, split_words
from reviewrec.runtime import checkpoint_to_parquet


def _split_lowercase_words(texts: pa.Array) -> Tokens:
    return split_words(pc.ascii_lower(texts))


def score_with_unigrams(docs: DataFrame, is_train: Column) -> DataFrame:
    """Score every text with a unigram model fitted on the rows where ``is_train`` is true.

    The tokens of a text are its ASCII-lowercased words plus one EOS token. With N training tokens,
    V of them distinct, a token seen c times has probability (c + 1) / (N + V + 1).

    Returns (doc_id, text_hash, n_tokens, n_known, train_tokens, score), where ``score`` is a log10
    probability. An empty text has only the EOS token. With no training rows, every score is 0.
    """
    counts = count_tokens(docs, _split_lowercase_words, "string", is_train).filter(
        "count > 0"
    )
    vocabulary, _ = checkpoint_to_parquet(
        counts.withColumn("value", log10(col("count") + 1)), "word-counts"
    )
    vocab_size, n_train_words = vocabulary.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    n_train_docs = docs.filter(is_train).count()
    denominator = (n_train_words + n_train_docs) + (vocab_size + (n_train_docs > 0)) + 1

    n_tokens = col("n_tokens") + 1
    score = (
        col("total") + math.log10(n_train_docs + 1) - n_tokens * math.log10(denominator)
    )
    return sum_token_values(docs, _split_lowercase_words, vocabulary).select(
        "doc_id",
        "text_hash",
        n_tokens.alias("n_tokens"),
        (col("n_found") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
        score.alias("score"),
    )
