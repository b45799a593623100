"""Read input tables as file streams in multiple micro-batches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from reviewrec import folders
from reviewrec.runtime import parallelism, estimate_scan_bytes
from reviewrec.sources.schemas import SCHEMAS, declared_columns, with_declared_types
from reviewrec.sources.store import Output
from reviewrec.sources.tables import Tables

MIN_BATCHES = 3
BATCH_BYTES_PER_CORE = 1 << 30
MIN_CHUNK_BYTES = 256 << 10


def _append_new_keys(df: DataFrame, key: str, path: str) -> DataFrame:
    """Append rows whose ``key`` is not yet in ``path`` and return all rows stored there.

    The output is split into enough files for several micro-batches. Rows with the same key share
    a file, so the next run can complete an interrupted write.
    """
    spark, new_df = df.sparkSession, df
    reader = spark.read.schema(df.schema)
    path_exists = folders.exists(spark, path)
    if path_exists:
        new_df = df.join(reader.parquet(path), key, "left_anti")
    if not path_exists or not new_df.isEmpty():
        files_per_batch = math.ceil(
            estimate_scan_bytes(df) / (MIN_BATCHES * MIN_CHUNK_BYTES)
        )
        files_per_batch = max(1, min(files_per_batch, parallelism(spark)))
        new_df.repartition(MIN_BATCHES * files_per_batch, key).write.mode(
            "append"
        ).parquet(path)
    return reader.parquet(path)


def open_input_stream(
    tables: Tables, output: Output, name: str, *columns: str
) -> DataFrame:
    """Stream the given columns of an input, splitting any backlog into bounded micro-batches.

    A Parquet directory is streamed directly, so later runs pick up newly arrived files. For any
    other input, each run stages rows with new ids in the output's ``feed`` directory and streams
    from there.
    """
    spark = tables.spark
    location = tables.location(name)
    backlog_df = tables.whole(name, *columns)
    if not tables.is_parquet_folder(name):
        key = next(iter(SCHEMAS[name]))
        location = f"{output.folder}/feed"
        backlog_df = _append_new_keys(tables.select(name, key, *columns), key, location)

    num_batches = max(
        MIN_BATCHES,
        estimate_scan_bytes(backlog_df) // (BATCH_BYTES_PER_CORE * parallelism(spark)),
    )
    files_per_batch = max(1, len(backlog_df.inputFiles()) // num_batches)
    reader = spark.readStream.schema(backlog_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return with_declared_types(
        reader.parquet(location), declared_columns(name, *columns)
    )
