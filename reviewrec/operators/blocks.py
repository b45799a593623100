"""Tables serialized as one binary blob per block, the input format of `block_nested_loop`."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from reviewrec.functions.arrays import table_to_blob
from reviewrec.functions.scoring import rank_within_runs
from reviewrec.runtime import parallelism, checkpoint_to_parquet

# Every task reads all streamed blocks. Above this limit, a join is cheaper.
MAX_STREAMED_BLOCKS = 64


def choose_block_count(spark: SparkSession, num_rows: int, block_rows: int) -> int:
    """Return the block count for ``num_rows``, rounded up to a multiple of the core count."""
    num_cores = parallelism(spark)
    return num_cores * max(1, math.ceil(num_rows / (block_rows * num_cores)))


def pack_blocks(
    df: DataFrame,
    block_id: Column,
    num_blocks: int,
    preprocess: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Serialize each block to one blob in its own partition and return (block, rows)."""

    def serialize_block(table: pa.Table) -> pa.Table:
        blob = table_to_blob(preprocess(table.drop_columns("_block")))
        return pa.table({"block": table["_block"][:1], "rows": blob})

    partitioned = df.withColumn("_block", block_id.cast("int")).repartitionById(
        num_blocks, "_block"
    )
    return partitioned.groupBy("_block").applyInArrow(
        serialize_block, "block int, rows binary"
    )


def materialize_blocks(blocks: DataFrame) -> DataFrame:
    """Checkpoint the blobs in ``blocks`` to Parquet so that any number of tasks can read them."""
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    return checkpoint_to_parquet(blocks.select("rows"), "blocks", **options)[0]


def expand_ranges(
    group_ids: np.ndarray, range_starts: np.ndarray, counts: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand each row's range and yield (row indices, positions) in chunks.

    Row ``i`` covers ``counts[i]`` positions from ``range_starts[i]``. ``group_ids`` must be sorted.
    Groups are never split, so a chunk can exceed ``chunk_size`` pairs by at most one group's pairs.
    """
    rows = np.flatnonzero(counts)
    offsets = np.cumsum(counts[rows]) - counts[rows]
    group_starts = np.flatnonzero(np.diff(group_ids[rows], prepend=-1))
    splits = group_starts[
        np.flatnonzero(np.diff(offsets[group_starts] // chunk_size, prepend=-1))
    ]
    for start, stop in pairwise([*splits, len(rows)]):
        chunk = rows[start:stop]
        shifts = np.repeat(
            range_starts[chunk] - offsets[start:stop] + offsets[start], counts[chunk]
        )
        yield np.repeat(chunk, counts[chunk]), shifts + np.arange(len(shifts))


class TopNAccumulator:
    """Accumulates the ``n`` rows with the highest ``order`` per ``owner``, a zero-based group id.

    ``floors`` holds each group's minimum qualifying ``order``, which rises as rows are added.
    """

    def __init__(self, num_groups: int, n: int, tie_breakers: list[str]):
        self.floors = np.full(num_groups, -np.inf)
        self._n, self._found = n, []
        self._keys = [("owner", "ascending"), ("order", "descending")]
        self._keys += [(name, "ascending") for name in tie_breakers]

    def add(self, rows: pa.Table) -> None:
        self._found.append(rows)
        if sum(map(len, self._found)) > 2 * self._n * len(self.floors):
            self._cut()

    def _cut(self) -> pa.Table:
        rows = pa.concat_tables(self._found).combine_chunks()
        order = pc.sort_indices(rows, self._keys).to_numpy()
        group_ids = rows["owner"].to_numpy()[order]
        ranks = rank_within_runs(group_ids)
        is_nth = ranks == self._n
        self.floors[group_ids[is_nth]] = rows["order"].to_numpy()[order[is_nth]]
        self._found = [rows.take(order[ranks <= self._n])]
        pa.default_memory_pool().release_unused()
        return self._found[0]

    def ranked(self) -> Iterator[pa.Table]:
        """Yield the top rows with their ``rank`` in batches, or nothing if no rows were added."""
        if self._found:
            rows = self._cut()
            ranks = rank_within_runs(rows["owner"].to_numpy()).astype(np.int32)
            for batch in rows.append_column("rank", pa.array(ranks)).to_batches(
                1 << 16
            ):
                yield pa.table(batch)
