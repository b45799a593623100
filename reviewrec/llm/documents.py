"""Column expressions and join helpers for document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewrec.llm.texts import CHUNK_BYTES, chunk_batches
from reviewrec.runtime import prepare_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty()).alias("text_hash")


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts, replacing ``text`` with the ``output_ddl`` columns."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, chunk_bytes):
            passthrough_columns = chunk.drop_columns("text").columns
            yield pa.record_batch(
                [*passthrough_columns, *func(chunk["text"])], names=names
            )

    return df.mapInArrow(process_batches, schema)


def filter_by_document_keys(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Semi join or anti join ``docs`` with ``lookup`` on (doc_id, text_hash)."""
    keys = prepare_lookup(
        lookup.select("doc_id", "text_hash").distinct().toDF("listed_id", "listed_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(keys["listed_id"]) & (
        text_hash() == keys["listed_hash"]
    )
    return docs.join(keys, join_condition, how)
