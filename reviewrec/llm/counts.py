"""Count tokens across a corpus and look up per-token values without join skew."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from reviewrec.llm import ragged
from reviewrec.llm.documents import doc_id, map_texts, text_hash, text_or_empty
from reviewrec.llm.texts import Tokens, chunk_batches
from reviewrec.runtime import get_broadcast_threshold, checkpoint_to_parquet

MAX_BROADCAST_BYTES = 16 << 20

_CHUNK_BYTES = 2 << 20
_TASK_TOKENS = 1 << 19

Tokenize = Callable[[pa.Array], Tokens]


def _merge_token_counts(partials: list[pa.Table]) -> pa.Table:
    table = pa.concat_tables(partials)
    tokens = table["token"].combine_chunks().dictionary_encode()
    counts = np.bincount(tokens.indices, table["count"].to_numpy()).astype(np.int64)
    return pa.table({"token": tokens.dictionary, "count": counts})


def count_tokens(
    docs: DataFrame, tokenize: Tokenize, token_type: str, is_train: Column
) -> DataFrame:
    """Return (token, count) for every token in ``docs``, counting only ``is_train`` rows.

    Each task pre-aggregates its counts, up to a memory limit, before the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            tokens = tokenize(chunk["text"])
            train_mask = np.repeat(
                chunk["train"].to_numpy(False), np.diff(tokens.bounds)
            )
            counts = np.bincount(
                tokens.codes[train_mask], minlength=len(tokens.vocabulary)
            )
            partials.append(pa.table({"token": tokens.vocabulary, "count": counts}))
            if sum(map(len, partials)) > 2 * _TASK_TOKENS:
                partials = [_merge_token_counts(partials)]
                if len(partials[0]) > _TASK_TOKENS:
                    yield from partials.pop().to_batches()
        if partials:
            yield from _merge_token_counts(partials).to_batches()

    return (
        docs.select(text_or_empty(), coalesce(is_train, lit(False)).alias("train"))
        .mapInArrow(count_partition, f"token {token_type}, count bigint")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def find_broadcast_min_count(
    counts: DataFrame, row_bytes: Column, max_bytes: int = MAX_BROADCAST_BYTES
) -> int:
    """Return a minimum ``count`` such that the rows meeting it are small enough to broadcast.

    ``row_bytes`` gives the size of each row. The result is the smallest qualifying power of two,
    or 0 if all rows fit, and is computed from a histogram of at most 64 buckets.
    """
    remaining_bytes = min(max_bytes, get_broadcast_threshold(counts.sparkSession))
    bit_length = when(col("count") > 0, length(F.bin("count"))).otherwise(0)
    for bucket, size in sorted(
        counts.groupBy(bit_length).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return 1 << bucket
    return 0


def sum_token_values(
    docs: DataFrame, tokenize: Tokenize, lookup_df: DataFrame
) -> DataFrame:
    """Sum each row's token values using a materialized (token, count, value) lookup table.

    The most frequent tokens are broadcast, up to a size limit, and looked up map-side. The rest
    go through a shuffle join, which therefore has no hot keys.

    Returns (doc_id, text_hash, n_tokens, n_found, total).
    """
    token_bytes = (
        octet_length("token") if dict(lookup_df.dtypes)["token"] == "string" else lit(4)
    )
    min_count = find_broadcast_min_count(lookup_df, token_bytes + 12)
    frequent = (
        lookup_df.filter(col("count") >= min_count).select("token", "value").toArrow()
    )
    frequent_bc = docs.sparkSession.sparkContext.broadcast(frequent.combine_chunks())

    def sum_frequent_values(texts: pa.Array) -> list:
        tokens = tokenize(texts)
        indices = pc.index_in(frequent_bc.value["token"], tokens.vocabulary)
        values = np.full(len(tokens.vocabulary), np.nan)
        values[indices.drop_null().to_numpy()] = frequent_bc.value["value"].filter(
            indices.is_valid()
        )
        rare_indices = np.flatnonzero(np.isnan(values)[tokens.codes])
        rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
        return [
            np.diff(tokens.bounds),
            np.diff(tokens.bounds - rare_offsets),
            tokens.total(np.nan_to_num(values)),
            ragged.to_lists(
                tokens.vocabulary.take(tokens.codes[rare_indices]), rare_offsets
            ),
        ]

    token_type = lookup_df.schema["token"].dataType.simpleString()
    partial_sums = map_texts(
        docs.select(doc_id(), text_hash(), text_or_empty()),
        sum_frequent_values,
        f"n_tokens bigint, n_found bigint, total double, rare array<{token_type}>",
        _CHUNK_BYTES,
    )
    indexed_df, _ = checkpoint_to_parquet(
        partial_sums.withColumn("row", monotonically_increasing_id()), "token-sums"
    )
    # Decimal addition is order-independent, so identical texts get identical totals in every run.
    decimal_value = col("value").cast("decimal(28,15)")
    rare_sums = (
        indexed_df.select("row", explode("rare").alias("token"))
        .join(lookup_df.filter(col("count") < min_count), "token")
        .groupBy("row")
        .agg(count("*").alias("n_rare"), F.sum(decimal_value).alias("sum"))
    )
    return indexed_df.join(rare_sums, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_tokens",
        (col("n_found") + zeroifnull("n_rare")).alias("n_found"),
        (col("total") + zeroifnull(col("sum").cast("double"))).alias("total"),
    )
