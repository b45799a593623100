"""Find duplicate spans across a corpus while shuffling its texts only once.

Documents are hash-partitioned into shards of a few megabytes, and every pass reuses that shuffle.
Shards are never compared directly. They send records to hash buckets and receive responses:

1. Each shard sends its anchors and receives those that also occur elsewhere.
2. It sends the spans around those anchors as candidates and receives the confirmed duplicates.
3. It removes the duplicate spans.

Equal records are combined in each shard and at each hop, so only one is forwarded. This prevents
bucket skew even when a passage occurs in a third of all documents.
"""

from __future__ import annotations

import math
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from reviewrec.llm import parcels, ragged
from reviewrec.llm.documents import doc_id, count_text_bytes, text_or_empty
from reviewrec.runtime import parallelism

SHARD_BYTES = 4 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_INT = pa.int32()
_ANCHOR_SCHEMA = pa.schema(
    {
        "to": _INT,
        "shard": _INT,
        "bucket": _INT,
        "key": pa.uint32(),
        "shared": pa.bool_(),
    }
)
_REPEAT_SCHEMA = pa.schema({"to": _INT, "start": _INT, "length": _INT})


class Candidates(NamedTuple):
    """Spans of a shard that may be duplicates. Spans that can match have equal ``hashes``.

    A span is a confirmed duplicate if ``settled`` is set or a smaller id has the same ``content``.
    """

    hashes: np.ndarray
    content: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    settled: np.ndarray | None = None


class ShardView(Protocol):
    """A shard indexed for a `RepeatSearch`. Any two matching spans share an anchor."""

    anchors: np.ndarray

    def candidates(self, is_shared: np.ndarray) -> Candidates:
        """Return the candidate spans around anchors that occur more than once."""


class RepeatSearch(Protocol):
    """A duplicate detection strategy that `remove_repeats` runs over a corpus."""

    content_type: pa.DataType
    result_columns: str

    def view(self, shard: pa.Table) -> ShardView: ...

    def compare(self, content: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a bucket's duplicates as (candidate index, offset within candidate, length)."""

    def remove(self, shard: pa.Table, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Return a shard's result rows, given all its duplicate spans in any order."""


def doc_id_sort_keys(shard: pa.Table) -> np.ndarray:
    """Return document ids, replacing nulls with the maximum int64 so that they sort last."""
    return shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def group_spans_by_document(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Group a shard's sorted spans into one list per document, relative to the document start."""
    doc_starts = offsets[ragged.parent_indices_at(starts, offsets)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return ragged.to_lists(spans, np.searchsorted(starts, offsets))


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return each document's bytes with the given sorted, disjoint spans removed."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed_before = ragged.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return ragged.to_binary(data[keep_mask], offsets - removed_before)


def _sort_shard(shard: pa.Table) -> pa.Table:
    """Sort a shard so positions are stable across passes, as shuffle order is nondeterministic."""
    return shard.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    ).combine_chunks()


def _build_shard_records(shard: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    records = pa.table(columns)
    return records.append_column("shard", pa.repeat(shard["group"][0], len(records)))


def _with_columns(records: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(records.column_names, records.columns)) | columns)


def _build_bucket_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack a bucket id above the low 32 bits of each hash. Collisions only add extra candidates."""
    return ((hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)


def _get_anchor_keys(anchors: pa.Table) -> np.ndarray:
    return (
        anchors["bucket"].to_numpy().astype(np.int64) << 32 | anchors["key"].to_numpy()
    )


def _mark_shared_anchors(anchors: pa.Table) -> pa.Table:
    """Flag anchors duplicated in this group, forwarding only the copy with the lowest shard id."""
    codes = ragged.factorize(_get_anchor_keys(anchors))
    shard_ids = anchors["shard"].to_numpy()
    is_shared = anchors["shared"].to_numpy() | (np.bincount(codes)[codes] > 1)
    is_redundant = ragged.min_by_group(codes, shard_ids.astype(np.int64)) < shard_ids
    return _with_columns(
        anchors, shared=is_shared, to=pc.if_else(is_redundant, None, anchors["to"])
    )


def _resolve_exact_duplicates(candidates: pa.Table) -> pa.Table:
    """Mark candidates with the same content as a smaller id by nulling ``to`` and ``content``."""
    ids = candidates["id"].to_numpy()
    content = candidates["content"].combine_chunks()
    is_duplicate = candidates["to"].is_null().to_numpy()
    codes = ragged.factorize(content.filter(~is_duplicate))
    is_duplicate[~is_duplicate] = (
        ragged.min_by_group(codes, ids[~is_duplicate]) < ids[~is_duplicate]
    )
    masked_indices = pa.array(np.arange(len(ids)), mask=is_duplicate)
    return _with_columns(
        candidates,
        to=candidates["to"].take(masked_indices),
        content=content.take(masked_indices),
    )


class _DeduplicationPasses:
    """The passes of `remove_repeats`, in execution order, for ``count`` shards and buckets."""

    def __init__(self, search: RepeatSearch, count: int):
        self._search, self._count = search, count
        extra_fields = {"shard": _INT, "id": pa.int64(), "content": search.content_type}
        self.anchors = parcels.ShuffleRoute(_ANCHOR_SCHEMA, count)
        self.candidates = parcels.ShuffleRoute(
            pa.schema([*_REPEAT_SCHEMA, *extra_fields.items()]), count
        )
        self.repeats = parcels.ShuffleRoute(_REPEAT_SCHEMA, count)

    def send_anchors(self, shard: pa.Table) -> pa.Table:
        hashes = self._search.view(_sort_shard(shard)).anchors
        keys, _ = ragged.value_counts(_build_bucket_keys(hashes, self._count))
        bucket, key = np.divmod(keys, 1 << 32)
        is_shared = np.zeros(len(keys), bool)
        records = _build_shard_records(
            shard, to=bucket, bucket=bucket, key=key, shared=is_shared
        )
        return self.anchors.pack(records, shard)

    def answer_anchors(self, bucket: pa.Table) -> pa.Table:
        anchors = _mark_shared_anchors(self.anchors.unpack(bucket))
        shared_anchors = anchors.filter(anchors["shared"])
        return self.anchors.pack(
            _with_columns(shared_anchors, to=shared_anchors["shard"]), bucket
        )

    def send_candidates(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        view = self._search.view(_sort_shard(shard))
        keys = _build_bucket_keys(view.anchors, self._count)
        distinct_keys, counts = ragged.value_counts(keys)
        shared_keys = np.append(
            distinct_keys[counts > 1], _get_anchor_keys(self.anchors.unpack(responses))
        )
        candidates = view.candidates(
            pc.is_in(keys, pa.array(shared_keys)).to_numpy(zero_copy_only=False)
        )
        records = _build_shard_records(
            shard,
            to=pa.array(candidates.hashes % self._count, mask=candidates.settled),
            content=candidates.content,
            id=candidates.ids,
            start=candidates.starts,
            length=candidates.lengths,
        )
        return self.candidates.pack(_resolve_exact_duplicates(records), shard)

    def answer_candidates(self, bucket: pa.Table) -> pa.Table:
        records = self.candidates.unpack(bucket)
        confirmed = records.filter(records["to"].is_null())
        unresolved = records.drop_null()
        content = unresolved["content"].combine_chunks()
        ids = unresolved["id"].to_numpy()
        indices, offsets, lengths = self._search.compare(content, ids)
        matches = unresolved.take(indices)
        matches = _with_columns(
            matches, start=matches["start"].to_numpy() + offsets, length=lengths
        )
        duplicates = pa.concat_tables([confirmed, matches.cast(confirmed.schema)])
        return self.repeats.pack(
            _with_columns(duplicates, to=duplicates["shard"]), bucket
        )

    def cut(self, shard: pa.Table, responses: pa.Table) -> pa.Table:
        duplicates = self.repeats.unpack(responses)
        starts = duplicates["start"].to_numpy().astype(np.int64)
        return self._search.remove(
            _sort_shard(shard), starts, starts + duplicates["length"].to_numpy()
        )


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, shard_bytes: int
) -> DataFrame:
    """Remove duplicate spans from ``docs`` using ``search`` and return its result rows."""
    count = max(
        math.ceil(count_text_bytes(docs) / shard_bytes),
        2 * parallelism(docs.sparkSession),
    )
    # Duplicate texts have different ids, so hashing the id spreads even the largest group evenly.
    shard_id = pmod(xxhash64("doc_id", "text"), count).cast("int")
    shards = (
        docs.select(doc_id(), text_or_empty())
        .withColumn("group", shard_id)
        .groupBy("group")
    )

    # Wrap the methods in lambdas: Spark checks a function's arity and would count self.
    passes = _DeduplicationPasses(search, count)
    parcel_schema = parcels.PARCEL_SCHEMA
    anchors = shards.applyInArrow(lambda rows: passes.send_anchors(rows), parcel_schema)
    shared_anchors = passes.anchors.deliver(anchors, _mark_shared_anchors).applyInArrow(
        lambda rows: passes.answer_anchors(rows), parcel_schema
    )
    candidates = shards.cogroup(passes.anchors.deliver(shared_anchors)).applyInArrow(
        lambda rows, responses: passes.send_candidates(rows, responses), parcel_schema
    )
    duplicates = passes.candidates.deliver(
        candidates, _resolve_exact_duplicates
    ).applyInArrow(lambda rows: passes.answer_candidates(rows), parcel_schema)
    return shards.cogroup(passes.repeats.deliver(duplicates)).applyInArrow(
        lambda rows, responses: passes.cut(rows, responses), search.result_columns
    )
