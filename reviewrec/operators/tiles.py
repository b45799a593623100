"""Top-k search by dot product, in tiles of bounded size.

Members are grouped into cells, and a query visits only some cells. Within a cell, members are
hashed into shards and visitors into slices; a tile is one shard with one slice. So a crowded or
popular cell becomes many tasks, no task holds more than two blocks of vectors, and a tile emits at
most k rows per query. A first pass over each query's own cell gives it a floor, a score that k
matches already reach. The second pass goes only to cells that could beat that floor. There, cells
are taken in districts, so a query's vector is copied once per district and not once per cell.

The copies for all tiles can be many times the size of the input, so tiles run in waves, and only
one wave's copies are on disk at a time. Where queries visit a large share of the districts, copies
would grow with the square of the input, and none are made: both sides are stored once in blocks,
and each block of queries *sweeps* a bounded run of districts, raising its floors on the way.

The more cells there are, the less a query's own cell says about its best matches, and the more
candidates beat that floor. A large search therefore *scouts* a fixed share of the cells first, and
keeps nothing of that pass but the floors.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from reviewrec.folders import ScratchPath, TempFileTracker
from reviewrec.functions.arrays import flatten, table_from_blob
from reviewrec.functions.expressions import SCORE_SCALE, quantize_score, typed_literal
from reviewrec.functions.scoring import (
    ScoredPairs,
    concat_pairs,
    find_pairs_above_threshold,
    rank_within_runs,
)
from reviewrec.operators.blocks import pack_blocks
from reviewrec.operators.districts import (
    assign_districts,
    iter_probe_groups,
    build_probe_routes,
)
from reviewrec.operators.mutual import ReverseTopK, plan_mutual_probes
from reviewrec.operators.numbering import top_rows
from reviewrec.runtime import (
    get_broadcast_threshold,
    materialize,
    prepare_lookup_with_metrics,
    parallelism,
    checkpoint_to_parquet,
    block_nested_loop,
    wave_count,
)

log = logging.getLogger(__name__)

BLOCK_ROWS = 32_768
BLOCK_BYTES = 48 << 20
MIN_TILE_PAIRS = 500_000
MAX_WAVES = 4
MAX_TASKS = 100_000
GROUPS_PER_MATCH = 8
# What a row takes in a shuffle besides its vector.
ROW_BYTES = 64
# The waves' matches are cut to k per query whenever they have grown to this many times that.
UNMERGED_LISTS = 4
# Queries sweep if they make more trips than this, and to more than this share of the districts.
SWEEP_TRIPS = 2
SWEEP_SHARE = 1 / 8
SWEEP_BLOCKS = 32

MATCH_SCHEMA = "id string, match_id string, score double, rank int"


@dataclass(frozen=True)
class SearchSide:
    """Rows of (cell, id, vector), and how many there are in each cell."""

    rows: DataFrame
    sizes: Mapping[int, int]

    @staticmethod
    def of(rows: DataFrame) -> SearchSide:
        """Count the rows per cell. Cells are bounded in number by whoever made them."""
        return SearchSide(rows, dict(rows.groupBy("cell").count().collect()))

    @staticmethod
    def undivided(rows: DataFrame, count: int) -> SearchSide:
        return SearchSide(rows.withColumn("cell", lit(0)), {0: count})


@dataclass(frozen=True)
class MatchCriteria:
    """Keep the ``k`` best members that score under ``below``; ties go to the lower id.

    ``width``, the length of the vectors, only sizes the waves.
    """

    k: int
    block_rows: int
    below: float | None = None
    exclude_self: bool = True
    width: int = 0

    @property
    def ceiling(self) -> float:
        """The lowest score that rounds to ``below`` or more."""
        return math.inf if self.below is None else self.below - 0.5 / SCORE_SCALE


def block_rows_for(width: int) -> int:
    return max(1, min(BLOCK_ROWS, BLOCK_BYTES // (8 * max(width, 1))))


class Tiling:
    """How many shards and slices each cell is cut into, so that tiles are small and even.

    ``scored`` is the number of pairs that the tiles score, if that is not all of their pairs.
    """

    def __init__(
        self,
        queries: SearchSide,
        members: SearchSide,
        block_rows: int,
        scored: int | None = None,
    ):
        self._queries = queries.rows
        self._members = members.rows
        work = sum(
            count * members.sizes.get(cell, 0) for cell, count in queries.sizes.items()
        )
        # Tiles of different cells differ in size, so there must be more of them to even out.
        waves = min(len(members.sizes), MAX_WAVES) or 1
        slots = waves * parallelism(members.rows.sparkSession)
        fair_share = max(work / slots, MIN_TILE_PAIRS)
        self._cuts, self._tiles, self._copies = [], 0, [0]
        for cell in range(max([*members.sizes, *queries.sizes], default=0) + 1):
            held = members.sizes.get(cell, 0)
            visiting = queries.sizes.get(cell, 0)
            shards = math.ceil(held / block_rows)
            slices = math.ceil(visiting / block_rows)
            while held * visiting > fair_share * shards * slices:
                # A copy of a query also costs its result rows, so queries are copied less readily.
                if held / shards > 16 * visiting / slices:
                    shards *= 2
                else:
                    slices *= 2
            self._cuts.append(
                {"shards": shards, "slices": slices, "start": self._tiles}
            )
            self._tiles += shards * slices
            self._copies.append(self._copies[-1] + held * slices + visiting * shards)
        # Small tiles share a task.
        visits = sum(queries.sizes.values())
        needed = max(work / min(fair_share, block_rows**2), visits / block_rows)
        self._tasks = max(1, min(self._tiles, 2 * math.ceil(needed), MAX_TASKS))
        log.debug(
            "scoring %d pairs in %d tiles",
            work if scored is None else scored,
            self._tiles,
        )

    @property
    def splits_cells(self) -> bool:
        """Whether a query can meet the members of one cell in more than one tile."""
        return any(cut["shards"] > 1 and cut["slices"] for cut in self._cuts)

    def waves(self, width: int) -> list[range]:
        """The tiles in runs that each shuffle a bounded amount of vectors ``width`` long."""
        count = wave_count(
            self._members.sparkSession, self._copies[-1] * (8 * width + ROW_BYTES)
        )
        starts = [*[cut["start"] for cut in self._cuts], self._tiles]
        ends = np.interp(
            np.linspace(0, self._copies[-1], count + 1), self._copies, starts
        )
        ends = np.unique(np.rint(ends).astype(np.int64)).tolist()
        return [range(*bounds) for bounds in pairwise(ends)] or [range(0)]

    def apply(
        self,
        task: Callable[[pa.Table, pa.Table], pa.Table],
        barred: DataFrame | None = None,
        wave: range | None = None,
    ) -> DataFrame:
        """Run ``task(queries, members)``, which returns a `match_table`, on all tiles or a wave.

        A row of ``barred`` (cell, id, barred_id) joins the queries of the tile where the two meet.
        """
        wave = wave or range(self._tiles)
        tasks = math.ceil(self._tasks * len(wave) / self._tiles) if wave else 1
        cuts = typed_literal(
            self._cuts, "array<struct<shards: bigint, slices: bigint, start: bigint>>"
        )
        cut = cuts[col("cell")]

        def pieces(count: str, by: str | None) -> str:
            return (
                f"array(pmod(xxhash64({by}), {count}))"
                if by
                else f"sequence(0, {count} - 1)"
            )

        def tiled(
            rows: DataFrame, shard_by: str | None, slice_by: str | None
        ) -> DataFrame:
            """Send each row to its own shard or slice, and to all of the other kind."""
            tile = "(cut.start + shard * cut.slices + slice)"
            return (
                rows.withColumn("cut", cut)
                .filter("cut.shards * cut.slices > 0")
                .selectExpr("*", f"explode({pieces('cut.shards', shard_by)}) AS shard")
                .selectExpr("*", f"explode({pieces('cut.slices', slice_by)}) AS slice")
                .selectExpr(
                    *rows.columns, f"{tile} AS tile", f"int({tile} % {tasks}) AS task"
                )
                .filter(f"tile >= {wave.start} AND tile < {wave.stop}")
            )

        visitors = tiled(self._queries, None, "id")
        if barred is not None:
            met = barred.join(
                self._queries.select("cell", "id"), ["cell", "id"], "left_semi"
            )
            bars = tiled(met, "barred_id", "id")
            visitors = visitors.unionByName(bars, allowMissingColumns=True)
        left, right = (
            rows.toDF(*rows.columns)
            .repartitionById(tasks, "task")
            .groupBy("task", "tile")
            for rows in (visitors, tiled(self._members, "id", None))
        )
        return left.cogroup(right).applyInArrow(task, MATCH_SCHEMA)


def _id_order(rows: pa.Table) -> np.ndarray:
    return np.argsort(pc.sort_indices(rows["id"]).to_numpy())


def build_match_table(
    queries: pa.Table, members: pa.Table, found: Iterable[ScoredPairs]
) -> pa.Table:
    """Rows of `MATCH_SCHEMA` for pairs in query order; ``rank`` counts each query's pairs."""
    rows, columns, scores = concat_pairs(found)
    return pa.table(
        {
            "id": queries["id"].take(rows),
            "match_id": members["id"].take(columns),
            "score": scores,
            "rank": rank_within_runs(rows).astype(np.int32),
        }
    )


def _split_queries_and_exclusions(
    visitors: pa.Table, members: pa.Table, rule: MatchCriteria
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The real queries among a tile's visitors, and the places of the pairs that must not match."""
    queries, ours, theirs = visitors, [], []
    if "barred_id" in visitors.column_names:
        queries = visitors.filter(visitors["barred_id"].is_null())
        ours = visitors["id"].chunks
        theirs = visitors["barred_id"].chunks
    selves = queries["id"].chunks if rule.exclude_self else []

    def places(ids: list[pa.Array], among: pa.Table) -> np.ndarray:
        found = pc.index_in(
            pa.chunked_array(ids, among["id"].type), among["id"].combine_chunks()
        )
        return found.fill_null(-1).to_numpy()

    rows = places(ours + selves, queries)
    columns = places(theirs + selves, members)
    return queries, rows[columns >= 0], columns[columns >= 0]


def _top_k_pairs(
    queries: pa.Table,
    members: pa.Table,
    rule: MatchCriteria,
    floors: np.ndarray,
    barred_rows: np.ndarray,
    barred_columns: np.ndarray,
    in_return: ReverseTopK | None = None,
) -> ScoredPairs:
    ceiling = rule.ceiling
    id_order = _id_order(members)
    groups = min(len(members), GROUPS_PER_MATCH * rule.k)

    def least(chunk: slice, rough: np.ndarray, error: float) -> np.ndarray:
        """The k-th highest of the maxima of groups of members: k matches reach it for certain."""
        here = (barred_rows >= chunk.start) & (barred_rows < chunk.stop)
        rough[barred_rows[here] - chunk.start, barred_columns[here]] = -np.inf
        if rule.below is not None:
            rough[rough > ceiling + error] = -np.inf
        if groups < rule.k:
            return floors[chunk]
        tops = (
            rough[:, len(members) % groups :]
            .reshape(len(rough), -1, groups)
            .max(axis=1)
        )
        tops[tops > ceiling - error] = -np.inf
        return np.maximum(
            floors[chunk], np.partition(tops, -rule.k)[:, -rule.k] - error
        )

    def best(rows: np.ndarray, columns: np.ndarray, scores: np.ndarray) -> ScoredPairs:
        kept = np.flatnonzero((scores < ceiling) & (scores >= floors[rows]))
        shortfall = np.rint(SCORE_SCALE - scores[kept] * SCORE_SCALE).astype(np.int64)
        # One integer holds query, score and id order, which sorts far faster than three keys.
        key = (((rows[kept] - rows[:1]) << 31) + shortfall) * len(members) + id_order[
            columns[kept]
        ]
        kept = kept[np.argsort(key)][rank_within_runs(rows[kept]) <= rule.k]
        return rows[kept], columns[kept], scores[kept]

    found = []
    for pairs in find_pairs_above_threshold(
        queries, members, least, in_return and in_return.floors
    ):
        found.append(best(*pairs))
        if in_return:
            in_return.add(*pairs)
    return concat_pairs(found)


def _top_k_in_home_cell(
    visitors: pa.Table, members: pa.Table, rule: MatchCriteria
) -> pa.Table:
    queries, *barred = _split_queries_and_exclusions(visitors, members, rule)
    found = _top_k_pairs(
        queries, members, rule, np.full(len(queries), -np.inf), *barred
    )
    return build_match_table(queries, members, [found])


def _district_matches(
    visitors: pa.Table, members: pa.Table, rule: MatchCriteria
) -> list[pa.Table]:
    """Each member's best mutual visitors and, last, each query's best members at all its stops."""
    queries, ours, theirs = _split_queries_and_exclusions(visitors, members, rule)
    stops = queries["stops"]
    queries = queries.drop_columns("stops").combine_chunks()
    members, found = members.combine_chunks(), []
    best = ReverseTopK(
        queries["floor"].to_numpy(), _id_order(members), rule.k, rule.ceiling
    )
    for visiting, held, mutual in iter_probe_groups(stops, members["home"].to_numpy()):
        guests = queries.take(visiting)
        hosts = members.take(held)
        in_return = None
        if mutual:
            floors = hosts["floor"].to_numpy()
            in_return = ReverseTopK(floors, _id_order(guests), rule.k, rule.ceiling)
        here = np.isin(ours, visiting) & np.isin(theirs, held)
        barred = np.searchsorted(visiting, ours[here]), np.searchsorted(
            held, theirs[here]
        )
        needed = best.floors[visiting]
        rows, columns, scores = _top_k_pairs(
            guests, hosts, rule, needed, *barred, in_return
        )
        best.add(held[columns], visiting[rows], scores)
        if mutual:
            found.append(build_match_table(hosts, guests, [in_return.pairs()]))
    return [*found, build_match_table(queries, members, [best.pairs()])]


def _top_k_in_district(
    visitors: pa.Table, members: pa.Table, rule: MatchCriteria
) -> pa.Table:
    return pa.concat_tables(_district_matches(visitors, members, rule))


def _top_k_and_update_thresholds(
    matches: pa.Table, ids: pa.Array, floors: np.ndarray, k: int
) -> pa.Table:
    """The ``k`` best matches of each of ``ids``. Raises the ``floors`` of those that have ``k``."""
    rows = pc.index_in(matches["id"], ids).to_numpy()
    scores = matches["score"].to_numpy()
    shortfall = np.rint(SCORE_SCALE - scores * SCORE_SCALE).astype(np.int64)
    keys = pa.table(
        {"key": (rows.astype(np.int64) << 32) + shortfall, "tie": matches["match_id"]}
    )
    order = pc.sort_indices(
        keys, [("key", "ascending"), ("tie", "ascending")]
    ).to_numpy()
    places = rank_within_runs(rows[order])
    last = order[places == k]
    np.maximum.at(floors, rows[last], scores[last])
    return matches.take(order[places <= k])


def _scan_districts(
    block: pa.Buffer, districts: Iterator[pa.Buffer], rule: MatchCriteria
) -> Iterator[pa.Table]:
    """`_district_matches` of a block of queries in one district after another."""
    queries, best = table_from_blob(block), []
    travellers, planned = flatten(queries["trips"])
    ids = queries["id"].combine_chunks()
    floors = queries["floor"].to_numpy().copy()
    queries = queries.drop_columns(["trips", "floor"])
    for members in map(table_from_blob, districts):
        pa.default_memory_pool().release_unused()
        here = np.flatnonzero(
            planned.field("cell").to_numpy() == members["cell"][0].as_py()
        )
        if len(rows := travellers[here]):
            visitors = queries.take(rows).append_column("floor", pa.array(floors[rows]))
            visitors = visitors.append_column(
                "stops", planned.field("stops").take(here)
            )
            *in_return, own = _district_matches(visitors, members, rule)
            yield from in_return
            if len(own):
                best = [
                    _top_k_and_update_thresholds(
                        pa.concat_tables([*best, own]), ids, floors, rule.k
                    )
                ]
    yield from best


def _scan_member_blocks(
    travelling: DataFrame, count: int, hosts: SearchSide, rule: MatchCriteria
) -> list[DataFrame]:
    """The matches of ``count`` queries with ``trips``, one table per run of member blocks."""
    sizes = [hosts.sizes.get(district, 0) for district in range(max(hosts.sizes) + 1)]
    ends = np.cumsum(
        [0, *[math.ceil(size / rule.block_rows) for size in sizes]]
    ).tolist()
    first, past = (
        typed_literal(ends, "array<bigint>")[col("cell") + step] for step in (0, 1)
    )
    shard = first + pmod(xxhash64("id"), past - first)
    members, _ = checkpoint_to_parquet(
        pack_blocks(hosts.rows, shard, ends[-1]), "blocks"
    )

    cores = parallelism(travelling.sparkSession)
    slices = cores * math.ceil(2 * count / (rule.block_rows * cores))
    queries = pack_blocks(travelling, pmod(xxhash64("id"), slices), slices)
    queries, task = materialize(queries.select("rows")), partial(
        _scan_districts, rule=rule
    )
    starts = range(0, ends[-1], SWEEP_BLOCKS)
    runs = [
        members.filter(col("block").between(at, at + SWEEP_BLOCKS - 1)) for at in starts
    ]
    return [
        block_nested_loop(queries, run.select("rows"), task, MATCH_SCHEMA)
        for run in runs
    ]


def _apply_by_wave(
    tiling: Tiling, task: Callable, rule: MatchCriteria, barred: DataFrame | None
) -> list[DataFrame]:
    def run(visitors: pa.Table, held: pa.Table) -> pa.Table:
        matches = task(visitors, held, rule)
        # Arrow keeps what it has freed, and a worker outlives its task.
        pa.default_memory_pool().release_unused()
        return matches

    return [tiling.apply(run, barred, wave) for wave in tiling.waves(rule.width)]


def _merge_sequentially(
    parts: list[DataFrame], merge: Callable[[DataFrame], DataFrame], room: float
) -> tuple[DataFrame, ScratchPath]:
    """Compute one part after another and store their ``merge``; early too, past ``room`` rows."""

    def folded(stored: list[tuple[DataFrame, ScratchPath]], *more: DataFrame):
        rows = reduce(DataFrame.union, [*[part for part, _ in stored], *more])
        result = checkpoint_to_parquet(merge(rows), "matches")
        for _, folder in stored:
            folder.remove()
        return result

    stored, added = [], 0
    for part in parts[:-1]:
        stored.append(checkpoint_to_parquet(part, "matches"))
        if (added := added + stored[-1][0].count()) > room:
            stored, added = [folded(stored)], 0
    return folded(stored, parts[-1])


def _merge_into_ranked_lists(
    lists: DataFrame,
    parts: list[DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    room: float,
) -> DataFrame:
    """Store the ranked ``lists`` with ``parts`` merged in. If few lists change, only those move."""
    with TempFileTracker() as files:
        better, _ = _merge_sequentially(parts, merge, room)
        changed, found = prepare_lookup_with_metrics(
            better.filter(col("rank") == 1).select("id")
        )
    if found["size"] > get_broadcast_threshold(lists.sparkSession):
        whole = merge(lists.union(better))
    else:
        redone = merge(lists.join(changed, "id", "left_semi").union(better))
        whole = lists.join(changed, "id", "left_anti").union(redone)
    stored, _ = checkpoint_to_parquet(whole, "matches")
    files.remove()
    return stored


def _key_by_district(members: SearchSide, districts: list[int]) -> SearchSide:
    """The members with their district as ``cell``, and their cell as ``home``."""
    held: Counter[int] = Counter()
    for cell, size in members.sizes.items():
        held[districts[cell]] += size
    district = typed_literal(districts, "array<int>")[col("cell")]
    return SearchSide(
        members.rows.withColumns({"home": col("cell"), "cell": district}), held
    )


def _one_way_trips(districts: list[int], cells: Column) -> Column:
    return build_probe_routes(districts, cells, array().cast("array<int>"))


def _estimate_score_thresholds(
    queries: SearchSide,
    members: SearchSide,
    districts: list[int],
    rule: MatchCriteria,
    cells: Column,
) -> tuple[DataFrame, ScratchPath]:
    """(id, score), a score that ``k`` matches in the query's ``cells`` reach; ids may repeat."""
    scouts = queries.rows.withColumn("floor", lit(-math.inf))
    scouts = scouts.withColumn("trips", _one_way_trips(districts, cells)).drop("cell")
    with TempFileTracker() as blocks:
        runs = _scan_member_blocks(
            scouts,
            sum(queries.sizes.values()),
            _key_by_district(members, districts),
            rule,
        )
    last = when(F.count("*") == rule.k, F.min("score")).alias("score")
    reached = reduce(DataFrame.union, [run.groupBy("id").agg(last) for run in runs])
    stored = checkpoint_to_parquet(reached.dropna(), "floors")
    blocks.remove()
    return stored


def _search_districts(
    travelling: DataFrame,
    travellers: int,
    hosts: SearchSide,
    districts: list[int],
    rule: MatchCriteria,
    barred: DataFrame | None,
) -> list[DataFrame]:
    """Send queries on their ``trips``. Districts are tiled as cells; members keep a ``home``."""
    sizes = typed_literal(
        [hosts.sizes.get(cell, 0) for cell in range(len(districts))], "array<bigint>"
    )
    pairs = aggregate(
        "stops", lit(0).cast("long"), lambda n, s: n + sizes[shiftright(s, 1)]
    )
    visits = travelling.selectExpr("* EXCEPT (trips)", "inline(trips)")
    counts = visits.groupBy("cell").agg(F.count("*"), F.sum(pairs)).collect()
    guests = SearchSide(visits, {cell: count for cell, count, _ in counts})
    hosts = _key_by_district(hosts, districts)
    tiling = Tiling(
        guests, hosts, rule.block_rows, sum(scored for _, _, scored in counts)
    )
    if barred is not None:
        barred = barred.withColumn(
            "cell", typed_literal(districts, "array<int>")[col("cell")]
        )
    elif sum(guests.sizes.values()) > travellers * max(
        SWEEP_TRIPS, SWEEP_SHARE * len(hosts.sizes)
    ):
        return _scan_member_blocks(travelling, travellers, hosts, rule)
    return _apply_by_wave(tiling, _top_k_in_district, rule, barred)


def find_top_k_matches(
    queries: SearchSide,
    members: SearchSide,
    rule: MatchCriteria,
    further_cells: Column | None = None,
    barred: DataFrame | None = None,
    symmetric: bool = False,
    scouted_cells: Column | None = None,
    mostly_at_home: bool = False,
) -> DataFrame:
    """(id, match_id, score, rank) for queries that each sit in one cell. No vector is over 1 long.

    ``further_cells`` lists, from a query's ``vector``, ``cell`` and ``floor``, the other cells that
    it must visit. Without it, only its own cell is searched. Set ``symmetric`` if every member is
    a query too and nothing is barred: cells that search each other then share their scores.
    With further cells, the result is stored and no longer depends on the inputs' files.
    ``scouted_cells`` lists in the same way those that set a query's floor along with its own.
    Set ``mostly_at_home`` if few queries are likely to find anything better in further cells.
    """

    def merged(candidates: DataFrame) -> DataFrame:
        order = [quantize_score("score").desc(), "match_id"]
        return top_rows(candidates.drop("rank"), ["id"], order, rule.k)

    count = sum(queries.sizes.values())
    room = UNMERGED_LISTS * rule.k * count
    districts = assign_districts(members.sizes, rule.block_rows)
    if scouted_cells is None or barred is not None:
        tiling = Tiling(queries, members, rule.block_rows)
        parts = _apply_by_wave(tiling, _top_k_in_home_cell, rule, barred)
        merge = merged if tiling.splits_cells else lambda matches: matches
        if further_cells is None:
            return (
                merge(parts[0])
                if len(parts) == 1
                else _merge_sequentially(parts, merge, room)[0]
            )
        at_home, home_folder = _merge_sequentially(parts, merge, room)
        reached = at_home.filter(col("rank") == rule.k)
    else:
        scouted_cells, further_cells = (
            array_append(cells, col("cell")) for cells in (scouted_cells, further_cells)
        )
        reached, home_folder = _estimate_score_thresholds(
            queries, members, districts, rule, scouted_cells
        )
        at_home = reached.sparkSession.createDataFrame([], MATCH_SCHEMA).limit(0)

    floors = reached.groupBy("id").agg(F.max("score").alias("floor"))
    routed = (
        queries.rows.join(floors, "id", "left")
        .withColumn("floor", coalesce("floor", lit(-math.inf)))
        .withColumn("further", further_cells)
    )
    if symmetric:
        held = coalesce(col("id").isin(members.rows.select("id")), lit(False))
        routed, route_folder = checkpoint_to_parquet(
            routed.withColumn("held", held), "routes"
        )
        members = SearchSide(
            routed.filter("held").drop("further", "held"), members.sizes
        )
        planned = build_probe_routes(districts, col("further"), col("mutual"))
        travelling = plan_mutual_probes(routed, members.sizes).withColumn(
            "trips", planned
        )
        travelling = travelling.drop("cell", "further", "mutual")
    else:
        planned = _one_way_trips(districts, col("further"))
        travelling = routed.withColumn("trips", planned).drop("cell", "further")
        travelling, route_folder = checkpoint_to_parquet(travelling, "routes")
    with TempFileTracker() as blocks:
        *parts, last = _search_districts(
            travelling, count, members, districts, rule, barred
        )
    if mostly_at_home:
        found = _merge_into_ranked_lists(at_home, [*parts, last], merged, room)
    else:
        found, _ = _merge_sequentially([*parts, last.union(at_home)], merged, room)
    blocks.remove()
    home_folder.remove()
    route_folder.remove()
    return found
