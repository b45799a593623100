"""Execution helpers shared by all jobs: reliable checkpoints and size-aware joins."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from reviewrec.folders import ScratchPath, TempFileTracker, checkpoint
from reviewrec.functions.expressions import typed_literal, quoted

BROADCAST_SETTING = "spark.reviewrec.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 48 << 20
MAX_INLINE_ROWS = 32_768
INLINE_ROW_BYTES = 256
SPREAD_BYTES_PER_CORE = 32 << 20
WAVE_SETTING = "spark.reviewrec.waveBytes"
WAVE_BYTES_PER_CORE = 384 << 20
# Approximate size of the dense user and item vectors relative to the review files.
MODEL_BYTES_PER_INPUT_BYTE = 100
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def wave_count(spark: SparkSession, shuffled_bytes: float) -> int:
    """Return the number of sequential passes (waves) needed to keep each shuffle within budget."""
    budget_bytes = spark.conf.get(
        WAVE_SETTING, str(WAVE_BYTES_PER_CORE * parallelism(spark))
    )
    return max(1, math.ceil(shuffled_bytes / int(budget_bytes)))


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session already configures it.

    By default, shuffle files remain until the next driver GC, which may be many passes later.
    """
    with _shuffle_cleanup_lock:
        if (
            managed := spark in _shuffle_cleanup_refcounts
            or spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        ):
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        if managed:
            with _shuffle_cleanup_lock:
                _shuffle_cleanup_refcounts[spark] -= 1
                if not _shuffle_cleanup_refcounts[spark]:
                    del _shuffle_cleanup_refcounts[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared checkpoint directory so it survives executor loss."""
    return checkpoint(frame)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up the checkpoints, temporary tables and shuffle files created in this context.

    Any result needed afterwards must be written elsewhere before the context exits.
    """
    with _shuffle_cleanup(spark), TempFileTracker() as temp_files:
        try:
            yield
        finally:
            temp_files.remove()


def settled(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate files."""
    outer_context = copy_context()
    with workspace(spark):
        return outer_context.run(materialize, build())


def measure(frame: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count its rows in the same pass."""
    materialized_df, observed = measure(frame, rows=count("*"))
    return materialized_df, observed["rows"]


def checkpoint_to_parquet(
    frame: DataFrame, label: str, **options: str
) -> tuple[DataFrame, ScratchPath]:
    """Truncate lineage with a temporary Parquet table that a later iteration can delete.

    Upstream shuffle files are deleted as soon as the table is written.
    """
    scratch = ScratchPath(frame.sparkSession, label)
    TempFileTracker.note(scratch.remove)
    with _shuffle_cleanup(frame.sparkSession):
        frame.write.options(**options).parquet(scratch.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(scratch.path), scratch


@contextmanager
def spilled(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Yield ``frame`` materialized as temporary Parquet files, which are deleted on exit."""
    materialized_df, scratch = checkpoint_to_parquet(frame, label)
    try:
        yield materialized_df
    finally:
        scratch.remove()


def _total_bytes(schema: StructType) -> Column:
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8L * coalesce(array_size({quoted(field.name)}), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def prepare_lookup_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `prepare_lookup`, but also compute the named aggregate metrics in the same pass."""
    materialized_df, observed = measure(
        frame, size=_total_bytes(frame.schema), **metrics
    )
    can_broadcast = observed["size"] <= get_broadcast_threshold(frame.sparkSession)
    return broadcast(materialized_df) if can_broadcast else materialized_df, observed


def prepare_lookup(frame: DataFrame) -> DataFrame:
    """Prepare a lookup table with few rows per key for a join with a possibly skewed table.

    The lookup is materialized and measured. If it is small it is broadcast, so the other side is
    not shuffled. Otherwise each side gets its own shuffle, which lets adaptive query execution
    (AQE) split the skewed partitions. AQE cannot do that when the join reads directly from an
    aggregation on the join key.
    """
    return prepare_lookup_with_metrics(frame)[0]


def inline_lookup(table: DataFrame) -> Callable[[Column], Column] | None:
    """Inline a (unique string key, value) table as a lookup expression; return None if too large.

    Unlike a join, the expression can be applied to array elements without exploding and
    regrouping. Spark scans map literals linearly, so the keys are hash-bucketed into small
    maps.
    """
    max_rows = min(
        MAX_INLINE_ROWS, get_broadcast_threshold(table.sparkSession) // INLINE_ROW_BYTES
    )
    key_col, value_col = map(col, table.columns)
    short_key_col = when(octet_length(key_col) <= INLINE_ROW_BYTES, key_col)
    collected = (
        table.select(short_key_col, value_col, F.hash(key_col))
        .limit(max_rows + 1)
        .toArrow()
    )
    if len(collected) > max_rows or collected[0].null_count:
        return None
    buckets: list[dict] = [{} for _ in range(len(collected) // 2 + 1)]
    for key, value, key_hash in zip(
        *[column.to_pylist() for column in collected.columns]
    ):
        buckets[key_hash % len(buckets)][key] = value
    maps = typed_literal(
        buckets, f"array<map<string, {table.schema[1].dataType.simpleString()}>>"
    )
    return lambda key: maps[pmod(F.hash(key), len(buckets))][key]


def estimate_scan_bytes(scan: DataFrame) -> int:
    """Return the optimizer's size estimate for ``scan`` (total file size for a file source)."""
    return scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def spread(scan: DataFrame, key: str, bytes_per_core: int | None = None) -> DataFrame:
    """Repartition ``scan`` across all cores if it is too small to have a row group per core."""
    num_cores = parallelism(scan.sparkSession)
    is_small = estimate_scan_bytes(scan) < num_cores * (
        bytes_per_core or SPREAD_BYTES_PER_CORE
    )
    return scan.repartition(num_cores, key) if is_small else scan


def block_nested_loop(
    outer_df: DataFrame, inner_df: DataFrame, task: Callable, schema: str
) -> DataFrame:
    """Run ``task(blob, blobs)`` for each ``outer_df`` blob, iterating over all ``inner_df`` blobs.

    Both inputs must be materialized tables with one binary column, and ``outer_df`` must have at
    most one row per partition. Blobs are read in place and never rewritten, regardless of how
    many tasks need them. ``task`` yields Arrow tables.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in zip(batch["held"], batch["passing"])
        )
        for outer_blob, first_inner_blob in rows:
            inner_blobs = chain([first_inner_blob], (blob for _, blob in rows))
            for table in task(
                outer_blob.as_buffer(), (blob.as_buffer() for blob in inner_blobs)
            ):
                yield from table.to_batches()

    coalesced_df = inner_df.toDF("passing").coalesce(1).hint("shuffle_replicate_nl")
    outer_on_first_row = when(
        monotonically_increasing_id() % 2**33 == 0, col("held")
    ).alias("held")
    joined_df = coalesced_df.crossJoin(outer_df.toDF("held")).select(
        outer_on_first_row, "passing"
    )
    return joined_df.mapInArrow(process_partition, schema)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that each can use cores the others leave idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        targets = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def run_within_disk_budget(reviews: DataFrame, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently, or serially if models of ``reviews`` would exceed the wave budget."""
    spark = reviews.sparkSession
    if wave_count(spark, MODEL_BYTES_PER_INPUT_BYTE * estimate_scan_bytes(reviews)) > 1:
        return [step() for step in steps]
    return run_in_parallel(spark, *steps)
