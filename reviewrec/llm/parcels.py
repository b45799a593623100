"""Shuffle many small records between numbered groups as compressed Arrow batches ("parcels").

A Spark row is several times the size of a hash, so all records with the same source and
destination group are packed into one row. With very many groups these batches would be nearly
empty, and a hot key present in every group would overload its destination. Records are then routed
over multiple hops, each of which resolves one digit of the destination id and may combine equal
keys, as in a tree aggregation. No group receives from more than `FAN_OUT` others.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from reviewrec.llm import ragged

FAN_OUT = 2048
PARCEL_SCHEMA = "group int, parcel binary"


class ShuffleRoute:
    """Routes records of ``schema`` to the group in column ``to``; null means the current group."""

    def __init__(self, schema: pa.Schema, n_groups: int):
        self._schema = schema
        self._hops = next(
            hops for hops in itertools.count(1) if FAN_OUT**hops >= n_groups
        )
        self._base = next(
            base for base in itertools.count(1) if base**self._hops >= n_groups
        )

    def pack(self, records: pa.Table, source_rows: pa.Table, hop: int = 0) -> pa.Table:
        """Pack ``records`` as `PARCEL_SCHEMA` rows for one hop from the group of ``source_rows``."""
        source_group = source_rows["group"][0].as_py()
        stride = self._base**hop
        records = records.select(self._schema.names).cast(self._schema)
        digits = records["to"].fill_null(source_group).to_numpy() // stride % self._base
        sorted_records = records.take(
            np.argsort(digits.astype(np.uint16), kind="stable")
        ).combine_chunks()
        sizes = np.bincount(digits)
        used_digits = np.flatnonzero(sizes)
        offsets = ragged.lengths_to_offsets(sizes)
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(batch.slice(offsets[digit], sizes[digit]).serialize())
            for batch in sorted_records.to_batches()
            for digit in used_digits
        ]
        next_groups = (
            source_group + (used_digits - source_group // stride % self._base) * stride
        ).astype(np.int32)
        return pa.table(
            {"group": next_groups, "parcel": pa.array(payloads, pa.binary())}
        )

    def unpack(self, rows: pa.Table) -> pa.Table:
        buffers = map(
            zstandard.ZstdDecompressor().decompress, rows["parcel"].to_pylist()
        )
        batches = [
            pa.ipc.read_record_batch(pa.py_buffer(buf), self._schema) for buf in buffers
        ]
        return pa.Table.from_batches(batches, self._schema).combine_chunks()

    def deliver(
        self,
        packed_df: DataFrame,
        combine: Callable[[pa.Table], pa.Table] = lambda records: records,
    ) -> GroupedData:
        """Route the output of `pack` through the remaining hops and group it by destination."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            return lambda rows: self.pack(combine(self.unpack(rows)), rows, hop)

        for hop in range(1, self._hops):
            packed_df = packed_df.groupBy("group").applyInArrow(
                make_relay(hop), PARCEL_SCHEMA
            )
        return packed_df.groupBy("group")
