"""Exact self-join of 64-bit fingerprints by Hamming distance.

The bits are split into m partitions. If the per-partition thresholds are at least -1 and sum to
distance - m + 1, two fingerprints within the distance are within the threshold in at least one
partition. This holds for any such allocation, so each fingerprint uses its cheapest one and skips
partitions (threshold -1) where it falls in a hot bucket. See Qin et al., "GPH: Similarity Search
in Hamming Space" (2018).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_count, col, lit, posexplode, xxhash64

from reviewrec.llm import ragged
from reviewrec.llm.counts import find_broadcast_min_count
from reviewrec.runtime import checkpoint_to_parquet

FINGERPRINT_BITS = 64
# Shuffling a probe costs about as much as checking this many candidates.
PROBE_COST = 16
MIN_HOT_BUCKET_SIZE = 4
TILE_ENTRIES = 1024

_CHUNK_PROBES = 1 << 20
_KEY_SCHEMA = "part int, key bigint, tile bigint"


def _compute_bit_correlation(fingerprints: DataFrame, rows: int) -> np.ndarray:
    """Compute the bit correlation matrix over all fingerprints, using 0 for constant bits."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(FINGERPRINT_BITS)
                & 1
            ).astype(float)
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(cooccurrence.size), "both": cooccurrence.ravel()}
        )

    partial_counts = fingerprints.mapInArrow(count_pairs, "cell bigint, both double")
    cooccurrence = np.zeros((FINGERPRINT_BITS, FINGERPRINT_BITS))
    for cell, count in partial_counts.groupBy("cell").sum("both").collect():
        cooccurrence.flat[cell] = count / max(rows, 1)
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    return np.divide(covariance, scale, out=np.zeros_like(scale), where=scale > 0)


def group_bits(correlation: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into equal-width partitions, greedily adding the most correlated bit to each.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """
    affinity = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(correlation)))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        width = len(unassigned) // remaining_parts
        group = [
            unassigned.pop(
                int(affinity[np.ix_(unassigned, unassigned)].sum(axis=1).argmax())
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
                )
            )
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's cheapest valid thresholds and their cost by dynamic programming.

    ``costs[row, part, t + 1]`` is the cost of threshold t, for t from -1 to the maximum distance.
    """
    num_rows, num_parts, num_options = costs.shape
    best_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        candidate_costs = np.full((num_rows, num_options, num_options), np.inf)
        for budget in range(num_options):
            candidate_costs[:, budget:, budget] = (
                best_costs[:, : num_options - budget] + costs[:, part, budget, None]
            )
        best_costs = candidate_costs.min(axis=2)
        choices.append(candidate_costs.argmin(axis=2))
    budgets = np.empty((num_rows, num_parts), np.int64)
    remaining = np.full(num_rows, num_options - 1)
    for part in range(num_parts - 1, 0, -1):
        budgets[:, part] = choices[part - 1][np.arange(num_rows), remaining]
        remaining = remaining - budgets[:, part]
    budgets[:, 0] = remaining
    return budgets - 1, best_costs[:, -1]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, flips) for flips in range(radius + 1))


def _choose_part_count(rows: int, max_distance: int) -> int:
    """Choose the number of bit partitions with the lowest estimated cost.

    Narrow partitions need fewer probes but produce more false positives as the corpus grows.
    """

    def estimate_cost(num_parts: int) -> float:
        probe_cost = PROBE_COST + rows / 2 ** (FINGERPRINT_BITS // num_parts)
        costs = [
            probe_cost * _hamming_ball_size(FINGERPRINT_BITS // num_parts, t)
            for t in range(-1, max_distance + 1)
        ]
        return allocate_thresholds(np.tile(costs, (1, num_parts, 1)))[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _to_bitmask(bits: tuple[int, ...] | list[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


class _BitPartition:
    """A subset of the fingerprint bits and the sizes of its hot buckets."""

    def __init__(self, number: int, bits: list[int], rows: int, hot_buckets: pa.Table):
        self.number = number
        self.bits = bits
        self.mask = _to_bitmask(bits)
        self.probe_cost = PROBE_COST + rows / 2 ** len(bits)
        part_buckets = hot_buckets.filter(
            hot_buckets["part"].to_numpy() == number
        ).sort_by("key")
        self._keys = part_buckets["key"].to_numpy()
        self._sizes = part_buckets["count"].to_numpy()

    def _bucket_sizes(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket size for each key, or 0 if the bucket is not hot."""
        if not len(self._keys):
            return np.zeros_like(keys)
        indices = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[indices] == keys, self._sizes[indices], 0)

    def _tiles(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of tiles (salted join keys) each bucket is split into."""
        return self._bucket_sizes(keys) // TILE_ENTRIES + 1

    def _keys_at(
        self, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of fingerprints with all keys at a Hamming distance of ``radius``."""
        if len(fingerprints):
            flip_masks = [
                _to_bitmask(bits) for bits in itertools.combinations(self.bits, radius)
            ]
            probe_counts = np.full(len(fingerprints), len(flip_masks))
            for rows in ragged.slices_by_size(probe_counts, _CHUNK_PROBES):
                yield rows, (fingerprints[rows, None] & self.mask) ^ np.array(
                    flip_masks, np.int64
                )

    def cost_at(self, fingerprints: np.ndarray, radius: int) -> np.ndarray:
        """Estimate the cost of probing at exactly ``radius`` and checking the candidates."""
        costs = np.full(
            len(fingerprints), self.probe_cost * math.comb(len(self.bits), radius)
        )
        for rows, keys in self._keys_at(fingerprints, radius):
            costs[rows] += self._bucket_sizes(keys).sum(axis=1)
        return costs

    def _rows(
        self, keys: np.ndarray, tiles: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        part = np.full(len(keys), self.number, np.int32)
        return pa.record_batch(
            {"part": part, "key": keys, "tile": tiles, "fingerprint": fingerprints}
        )

    def entries(self, fingerprints: np.ndarray, salts: np.ndarray) -> pa.RecordBatch:
        """Build index entries, assigning each fingerprint to one tile of its bucket."""
        keys = fingerprints & self.mask
        return self._rows(keys, salts % self._tiles(keys), fingerprints)

    def probes(self, fingerprints: np.ndarray, radius: int) -> Iterator[pa.RecordBatch]:
        """Replicate each fingerprint to every tile of the buckets at exactly ``radius``."""
        for rows, keys in self._keys_at(fingerprints, radius):
            num_tiles = self._tiles(keys)
            replicated = np.repeat(fingerprints[rows], num_tiles.sum(axis=1))
            num_tiles = num_tiles.ravel()
            yield self._rows(
                np.repeat(keys, num_tiles),
                ragged.concat_ranges(0, num_tiles),
                replicated,
            )


def _compute_thresholds(
    fingerprints: np.ndarray, parts: list[_BitPartition], max_distance: int
) -> np.ndarray:
    """Compute each fingerprint's threshold per bit partition; the last partition spans all bits.

    In a large cluster of near-duplicates, every partition has a hot bucket. It is then cheaper to
    enumerate all values within ``max_distance``, which caps the cost of any fingerprint.
    """
    *narrow_parts, full_part = parts
    costs = np.full((len(fingerprints), len(narrow_parts), max_distance + 2), np.inf)
    costs[:, :, 0] = 0
    max_cost = full_part.probe_cost * _hamming_ball_size(FINGERPRINT_BITS, max_distance)
    best_costs = np.full(len(fingerprints), np.inf)
    for radius in range(max_distance + 1):
        for part in narrow_parts:
            # Skip the estimate where the probes alone cost more than the best known plan.
            lower_bound = part.probe_cost * _hamming_ball_size(len(part.bits), radius)
            rows = np.flatnonzero(np.minimum(best_costs, max_cost) > lower_bound)
            radius_cost = part.cost_at(fingerprints[rows], radius)
            costs[rows, part.number, radius + 1] = (
                costs[rows, part.number, radius] + radius_cost
            )
        thresholds, best_costs = allocate_thresholds(costs)
    thresholds[best_costs > max_cost] = -1
    return np.column_stack(
        [thresholds, np.where(best_costs > max_cost, max_distance, -1)]
    )


def _find_hot_buckets(fingerprints: DataFrame, groups: list[list[int]]) -> pa.Table:
    """Return (part, key, count) for the largest buckets, up to the broadcast size limit."""
    keys = array(*[col("fingerprint").bitwiseAND(_to_bitmask(bits)) for bits in groups])
    buckets = fingerprints.select(posexplode(keys).alias("part", "key")).groupBy(
        "part", "key"
    )
    hot_buckets, checkpoint_dir = checkpoint_to_parquet(
        buckets.count().filter(col("count") >= MIN_HOT_BUCKET_SIZE), "buckets"
    )
    largest_buckets = hot_buckets.filter(
        col("count") >= find_broadcast_min_count(hot_buckets, lit(20))
    ).toArrow()
    checkpoint_dir.remove()
    return largest_buckets


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, num_parts: int | None = None
) -> DataFrame:
    """Find all (left, right) pairs, left < right, that differ in at most ``max_distance`` bits.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. ``num_parts``
    defaults to the cheapest number of bit partitions for the row count. Cost estimates affect only
    performance, never the result.
    """
    num_rows = fingerprints.count()
    correlation = _compute_bit_correlation(fingerprints, num_rows)
    groups = group_bits(
        correlation, num_parts or _choose_part_count(num_rows, max_distance)
    )
    hot_buckets = _find_hot_buckets(fingerprints, groups)
    bit_partitions = [
        _BitPartition(n, bits, num_rows, hot_buckets)
        for n, bits in enumerate([*groups, list(range(FINGERPRINT_BITS))])
    ]

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bit_partitions:
                yield part.entries(
                    batch["fingerprint"].to_numpy(), batch["draw"].to_numpy()
                )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            thresholds = _compute_thresholds(values, bit_partitions, max_distance)
            for part, radius in itertools.product(
                bit_partitions, range(max_distance + 1)
            ):
                yield from part.probes(
                    values[thresholds[:, part.number] >= radius], radius
                )

    schema = f"{_KEY_SCHEMA}, fingerprint bigint"
    salted = fingerprints.select("fingerprint", xxhash64("fingerprint").alias("draw"))
    entries = salted.mapInArrow(generate_entries, schema).withColumnRenamed(
        "fingerprint", "left"
    )
    probes = salted.mapInArrow(generate_probes, schema).withColumnRenamed(
        "fingerprint", "right"
    )
    within_distance = bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance
    return (
        probes.join(entries, ["part", "key", "tile"])
        .filter((col("left") < col("right")) & within_distance)
        .select("left", "right")
        .distinct()
    )
