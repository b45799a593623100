"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the similarity search, so edges connect distinct fingerprints
rather than documents. See Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, to_json

from reviewrec.llm import ragged
from reviewrec.llm.documents import (
    doc_id,
    map_texts,
    filter_by_document_keys,
    text_hash,
    text_or_empty,
)
from reviewrec.llm.hamming import find_hamming_pairs
from reviewrec.llm.texts import find_word_offsets
from reviewrec.operators.components import connected_components
from reviewrec.runtime import prepare_lookup, checkpoint_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_TASK_EDGES = 500_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of each space-joined word shingle, and the per-text offsets."""
    normalized = pc.binary_join(pc.ascii_split_whitespace(pc.ascii_lower(texts)), " ")
    data, byte_offsets = ragged.from_binary(normalized)
    starts, ends = find_word_offsets(data, byte_offsets)
    word_offsets = np.searchsorted(starts, byte_offsets)
    word_counts = np.diff(word_offsets)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    first_words = ragged.concat_ranges(word_offsets[:-1], shingle_counts)
    spans = zip(
        starts[first_words].tolist(),
        ends[first_words + np.repeat(widths - 1, shingle_counts)].tolist(),
    )
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(buffer[start:end], HASH_SEED) for start, end in spans], "<u8"
    )
    return hashes, ragged.lengths_to_offsets(shingle_counts)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    hashes, offsets = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * ragged.parent_indices(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents by the connected components of their fingerprints.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Words are
    ASCII-lowercased. A text with fewer than ``shingle_words`` words forms a single shingle. A text
    with no words has fingerprint 0, which is matched like any other.

    Returns (doc_id, text_hash, fingerprint, group, component_id). ``group`` is the group's
    representative fingerprint, or null for a row with no duplicates. ``component_id`` is the
    minimum id among the row and its duplicates, or null if all their ids are null.

    Null texts are treated as empty, null ids are kept, and identical rows each produce an output
    row. Other columns are not read, and empty input returns no rows.
    """
    fingerprints = map_texts(
        docs.select(doc_id(), text_hash(), text_or_empty()),
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
        "fingerprint bigint",
    )
    fingerprints, _ = checkpoint_to_parquet(fingerprints, "fingerprints")
    stats = fingerprints.groupBy("fingerprint").agg(F.min("doc_id"), count("*"))
    distinct, _ = checkpoint_to_parquet(
        stats.toDF("fingerprint", "first", "n"), "distinct"
    )
    edges = find_hamming_pairs(distinct.select("fingerprint"), max_distance)
    labels = connected_components(edges, _TASK_EDGES).toDF("fingerprint", "label")
    members = (
        distinct.join(labels, "fingerprint", "left")
        .filter("label IS NOT NULL OR n > 1")
        .select("fingerprint", "first", coalesce("label", "fingerprint").alias("group"))
    )
    members, _ = checkpoint_to_parquet(members, "members")
    min_ids = members.groupBy("group").agg(F.min("first").alias("smallest"))
    groups = members.drop("first").join(prepare_lookup(min_ids), "group")
    return fingerprints.join(prepare_lookup(groups), "fingerprint", "left").select(
        *fingerprints.columns,
        "group",
        coalesce("smallest", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group.

    Ties are broken by the smaller text hash, and rows with the same id and hash are reduced to one.
    All columns are preserved.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance).dropna(
        subset="group"
    )
    sort_key = struct(col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    key_counts, _ = checkpoint_to_parquet(
        groups.groupBy("group", sort_key.alias("entry")).count(), "entries"
    )
    representatives = key_counts.groupBy("group").agg(
        F.min(struct("entry", "count")).alias("keeper")
    )
    flagged_keys = key_counts.join(prepare_lookup(representatives), "group").select(
        "entry.*", "count", (col("entry") == col("keeper.entry")).alias("stays")
    )
    unique_docs = filter_by_document_keys(
        docs, flagged_keys.filter("NOT stays OR count > 1"), "left_anti"
    )
    tied_keys = flagged_keys.filter("stays AND count > 1")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = filter_by_document_keys(docs, tied_keys, "left_semi")
    # Comparing rows as JSON breaks ties deterministically, regardless of column types.
    first_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
    return unique_docs.union(
        tied_docs.groupBy(doc_id(), text_hash()).agg(first_row).select("row.*")
    )
