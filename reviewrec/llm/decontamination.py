"""Detect benchmark passages in training texts, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are chosen so that at least one seed still matches wherever the allowed substitutions occur
in a window. Training and benchmark seeds are joined, and each hit is verified against its context.
See Kucherov, Noé and Roytberg, "Multiseed Lossless Filtration" (2005).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count_distinct,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    transform,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructType

from reviewrec.functions.expressions import bind_once
from reviewrec.llm import ragged
from reviewrec.llm.documents import (
    doc_id,
    filter_by_document_keys,
    text_hash,
    valid_utf8_text,
)
from reviewrec.llm.hashing import hash_windows, hash_words
from reviewrec.llm.texts import Tokens, chunk_batches, split_words
from reviewrec.runtime import prepare_lookup, checkpoint_to_parquet

# Cap the Bloom filter of benchmark seeds at 32 MB, regardless of benchmark size.
MAX_FILTER_BITS = 1 << 28

_FILTER_BITS_PER_SEED = 128
_FILTER_PROBES = 4
_CHUNK_BYTES = 2 << 20
_BATCH_SEEDS = 1 << 15
_SEED_COLUMNS = (
    "n_words bigint, seed bigint, before bigint, after bigint, words array<bigint>"
)


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks and the window size, in words, of the overlaps to detect.

    The default masks detect every 13-word window with at most two substitutions.
    """

    masks: tuple[str, ...] = ("10111111", "1111001101", "10011010111")
    window: int = 13

    def __post_init__(self):
        if not all("1" in mask and len(mask) <= self.window for mask in self.masks):
            raise ValueError("every mask needs a one, and must fit into the window")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """Return the maximum substitutions tolerated in ``length`` words, or -1 if no mask fits."""
        shifted_masks = [
            int(m, 2) << shift
            for m in self.masks
            for shift in range(length - len(m) + 1)
        ]
        for count in itertools.count():
            for positions in itertools.combinations(range(length), count):
                substituted = sum(1 << pos for pos in positions)
                if all(mask & substituted for mask in shifted_masks):
                    return count - 1


_DEFAULT_SEEDS = SpacedSeeds()


def _normalize_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words, stripping non-alphanumeric characters."""
    words = split_words(texts)
    normalized = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
    stripped = pc.replace_substring_regex(
        normalized.filter(has_non_alpha), r"[^\p{L}\p{N}]+", ""
    )
    normalized = pc.replace_with_mask(normalized, has_non_alpha, stripped)
    return Tokens(normalized, words.codes, words.bounds).without_empty()


def _extract_seed_context(
    starts: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, config: SpacedSeeds
) -> list[pa.Array]:
    """Return each seed's preceding word count, remaining word count and context word hashes."""
    row_indices = ragged.parent_indices_at(starts, bounds)
    before = starts - bounds[row_indices]
    after = bounds[row_indices + 1] - starts
    offsets = np.arange(-config.reach, config.window)
    context = hashes.view(np.int64).take(starts[:, None] + offsets, mode="clip")
    context *= (offsets >= -before[:, None]) & (offsets < after[:, None])
    context_lists = ragged.to_lists(
        context.ravel(), len(offsets) * np.arange(len(starts) + 1)
    )
    return [pa.array(before), pa.array(after), context_lists]


def _extract_seeds(
    rows: DataFrame,
    config: SpacedSeeds,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Expand each ``text`` into one null-seed row plus a row per seed kept by ``select_seeds``."""
    schema = StructType([*rows.drop("text").schema, *StructType.fromDDL(_SEED_COLUMNS)])
    names = schema.names

    def process_chunk(chunk: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        words = _normalize_words(chunk["text"])
        hashes = hash_words(words.vocabulary)[0][words.codes]
        metadata = chunk.drop_columns("text").append_column(
            "n_words", np.diff(words.bounds)
        )
        null_columns = [
            pa.nulls(len(metadata), dtype)
            for dtype in [pa.int64()] * 3 + [pa.list_(pa.int64())]
        ]
        yield [*metadata.columns, *null_columns]
        for mask in config.masks:
            starts = ragged.window_starts(words.bounds, len(mask))
            seeds = hash_windows(
                hashes, starts, [i for i, bit in enumerate(mask) if bit == "1"]
            )
            selected = select_seeds(seeds)
            for i in range(0, len(selected), _BATCH_SEEDS):
                indices = selected[i : i + _BATCH_SEEDS]
                yield [
                    *metadata.take(
                        ragged.parent_indices_at(starts[indices], words.bounds)
                    ).columns,
                    pa.array(seeds[indices].view(np.int64)),
                    *_extract_seed_context(
                        starts[indices], hashes, words.bounds, config
                    ),
                ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            yield from (
                pa.record_batch(columns, names=names)
                for columns in process_chunk(chunk)
            )

    return rows.mapInArrow(process_batches, schema)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    target_bits = max(64, _FILTER_BITS_PER_SEED * seeds.count())
    num_bits = min(MAX_FILTER_BITS, 1 << target_bits.bit_length())
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    high = shiftrightunsigned("seed", 32)
    positions = array(
        *[(low + probe * high) % num_bits for probe in range(_FILTER_PROBES)]
    )
    blocks = (
        seeds.select(explode(positions).alias("place"))
        .groupBy(shiftright("place", 6))
        .agg(bit_or(expr("shiftleft(1L, CAST(place % 64 AS int))")))
        .toArrow()
    )
    bits = np.zeros(num_bits // 64, "<i8")
    bits[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bits.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    positions = seeds.astype(np.uint32)
    steps = (seeds >> 32).astype(np.uint32)
    candidates = np.arange(len(seeds))
    for _ in range(_FILTER_PROBES):
        positions &= 8 * len(bloom) - 1
        hits = np.flatnonzero(
            bloom.take(positions >> 3) >> (positions & 7).astype(np.uint8) & 1
        )
        candidates, steps, positions = (
            candidates[hits],
            steps[hits],
            positions[hits] + steps[hits],
        )
    return candidates


def _build_benchmark_seeds(benchmark: DataFrame, config: SpacedSeeds) -> DataFrame:
    """Extract seeds, deduplicated by seed and context so text shared by items is joined once."""
    items = benchmark.select("item_id", valid_utf8_text())
    return (
        _extract_seeds(items, config, lambda seeds: np.arange(len(seeds)))
        .filter("seed IS NOT NULL")
        .groupBy(
            "seed",
            col("words").alias("item_words"),
            least("before", lit(config.reach)).alias("item_before"),
            least("after", lit(config.window)).alias("item_after"),
            least("n_words", lit(config.window)).cast("int").alias("length"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )


def _matching_window_starts(config: SpacedSeeds) -> Column:
    """Return the word offsets of the windows around a seed hit that match within tolerance."""
    tolerance = lit([config.tolerance(n) for n in range(config.window + 1)])[
        col("length")
    ]
    min_lookback = col("length") - least("after", "item_after")
    max_lookback = least("before", "item_before")

    def find_starts(mismatches: Column) -> Column:
        def is_match(lookback: Column) -> Column:
            window = F.slice(mismatches, config.reach + 1 - lookback, col("length"))
            within_tolerance = (
                size(F.filter(window, lambda mismatch: mismatch)) <= tolerance
            )
            return lookback.between(min_lookback, max_lookback) & within_tolerance

        lookbacks = F.filter(lit(list(range(config.reach + 1))), is_match)
        return transform(lookbacks, lambda lookback: col("before") - lookback)

    return bind_once(zip_with("words", "item_words", lambda x, y: x != y), find_starts)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = _DEFAULT_SEEDS
) -> DataFrame:
    """Flag documents that overlap an (item_id, text) row of ``benchmark``.

    An overlap is a window of words that matches a window of an item within the masks' substitution
    tolerance; there are no false negatives. Case, punctuation and whitespace are ignored. An item
    shorter than the window must match in full, using the tolerance for its length. Items that are
    null or shorter than every mask never match, as they are indistinguishable from common phrases.

    Texts are never shuffled: a Bloom filter keeps only the seeds that may occur in the benchmark.

    Returns (doc_id, text_hash, n_words, contaminated, n_matched_words, item_id), where
    ``n_matched_words`` counts the words covered by overlaps and ``item_id`` is the smallest
    matching item id.

    Null texts are treated as empty, null ids are kept, and duplicate rows each get a result. Other
    columns are not read, and empty input produces no rows.
    """
    benchmark_seeds, _ = checkpoint_to_parquet(
        _build_benchmark_seeds(benchmark, config), "benchmark-seeds"
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )
    row_id = monotonically_increasing_id().alias("row")
    rows = docs.select(row_id, doc_id(), text_hash(), valid_utf8_text())
    rows, _ = checkpoint_to_parquet(
        _extract_seeds(
            rows, config, lambda seeds: _probe_bloom_filter(seeds, bloom.value)
        ),
        "seed-hits",
    )
    windows = (
        rows.filter("seed IS NOT NULL")
        .join(prepare_lookup(benchmark_seeds), "seed")
        .select(
            "row",
            "item_id",
            "length",
            explode(_matching_window_starts(config)).alias("start"),
        )
        .groupBy("row", "start")
        .agg(F.min("item_id").alias("item_id"), F.max("length").alias("length"))
    )
    word_index = explode(sequence("start", col("start") + col("length") - 1)).alias(
        "word"
    )
    overlaps = (
        windows.select("row", "item_id", word_index)
        .groupBy("row")
        .agg(count_distinct("word").alias("matched"), F.min("item_id").alias("item_id"))
    )
    docs_with_overlaps = rows.filter("seed IS NULL").join(overlaps, "row", "left")
    return docs_with_overlaps.select(
        "doc_id",
        "text_hash",
        "n_words",
        col("matched").isNotNull().alias("contaminated"),
        zeroifnull("matched").alias("n_matched_words"),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SpacedSeeds = _DEFAULT_SEEDS
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by `find_contamination`, preserving all columns."""
    flagged = find_contamination(docs, benchmark, config).filter("contaminated")
    return filter_by_document_keys(docs, flagged, "left_anti")
