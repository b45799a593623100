"""Grouping of cells into districts, so that a query is shuffled once per district, not per cell.

A *district* is a range of consecutive cells that fit in one tile. A *probe* is encoded as twice the
id of the cell to search, plus one if it is mutual. A *route* is a district together with a query's
probes in it, which are stored in the ``stops`` field.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reviewrec.functions.arrays import flatten


def assign_districts(cell_sizes: Mapping[int, int], capacity: int) -> list[int]:
    """Assign cells to districts of at most ``capacity`` members. A larger cell gets its own."""
    districts, district, district_size = [], 0, 0
    for cell in range(max(cell_sizes, default=0) + 1):
        cell_size = cell_sizes.get(cell, 0)
        if district_size and district_size + cell_size > capacity:
            district, district_size = district + 1, 0
        districts.append(district)
        district_size += cell_size
    return districts


def build_probe_routes(
    districts: list[int], one_way_cells: Column, mutual_cells: Column
) -> Column:
    """Group both lists of cells into routes. Cells past the last district are empty and skipped."""
    cell_to_district = np.array(districts, np.int32)

    @arrow_udf("array<struct<cell: int, stops: array<int>>>")
    def build_routes(one_way: pa.Array, mutual: pa.Array) -> pa.Array:
        keys = []
        for is_mutual, (rows, cells) in enumerate(map(flatten, (one_way, mutual))):
            cells = cells.to_numpy()
            keys.append(
                (rows << 32 | 2 * cells + is_mutual)[cells < len(cell_to_district)]
            )
        rows, probes = np.divmod(np.sort(np.concatenate(keys)), 1 << 32)
        district_ids = cell_to_district[probes // 2]
        starts = np.flatnonzero(np.diff(rows << 32 | district_ids, prepend=-1))
        probe_offsets = np.append(starts, len(probes)).astype(np.int32)
        probe_lists = pa.ListArray.from_arrays(probe_offsets, probes.astype(np.int32))
        routes = pa.StructArray.from_arrays(
            [district_ids[starts], probe_lists], ["cell", "stops"]
        )
        route_offsets = np.searchsorted(rows[starts], np.arange(len(one_way) + 1))
        return pa.ListArray.from_arrays(route_offsets.astype(np.int32), routes)

    return build_routes(one_way_cells, mutual_cells)


def iter_probe_groups(
    probe_lists: pa.ChunkedArray, member_cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield (query indices, member indices, is_mutual) for each distinct probe in a tile."""
    rows, probes = flatten(probe_lists)
    probes = probes.to_numpy()
    order = np.argsort(probes, kind="stable")
    unique_probes, starts = np.unique(probes[order], return_index=True)
    for probe, query_idx in zip(unique_probes, np.split(rows[order], starts[1:])):
        if len(member_idx := np.flatnonzero(member_cells == probe // 2)):
            yield query_idx, member_idx, bool(probe % 2)
