"""Exactly-once sinks that write micro-batches to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from reviewrec.sources.store import Output, StoredTable


def batch_tag(batch_id: int) -> str:
    return f"batch{batch_id}"


def add_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Write a batch idempotently, skipping the write if an interrupted run already committed it.

    Spark replays only the last batch, so checking the latest version's tag is enough. A replayed
    batch is still evaluated, because that is what commits the stream's state.
    """
    tag = batch_tag(batch_id)
    if table.is_at(tag):
        rows.write.format("noop").mode("append").save()
    else:
        table.add(rows, tag)


def drain(
    stream: DataFrame,
    output: Output,
    mode: str,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Pass all available input to ``write`` in micro-batches, then stop the query.

    Offsets and state are stored under ``checkpoint`` in the output directory, and the next run
    resumes from there.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", f"{output.folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    aggregated_df: DataFrame, output: Output, table: StoredTable
) -> DataFrame:
    """Upsert each batch's changed rows from a streaming aggregation and return the table."""
    drain(aggregated_df, output, "update", partial(add_once, table))
    return table.read_or_empty(aggregated_df.schema)
