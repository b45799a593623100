"""User vectors as points on the unit sphere, where Pearson correlation is a dot product."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    length,
    lit,
    sha2,
    size,
    when,
)

from reviewrec.folders import TempFileTracker
from reviewrec.functions import arrays
from reviewrec.functions.vectors import has_variance
from reviewrec.runtime import measure

DENSE_TERMS = 1024
DEDUP_DECIMALS = 13

_SPARSE_SCHEMA = "id string, vector binary, rare array<struct<term: string, weight: double>>, rare_mean double"


@dataclass(frozen=True)
class Points:
    """Normalized vectors. ``rows`` has (id, vector, wanted); ``wanted`` flags the query points."""

    rows: DataFrame
    count: int
    wanted: int
    width: int
    files: TempFileTracker


def _materialize_points(points: DataFrame, targets: DataFrame | None) -> Points:
    is_target = lit(True)
    if targets is not None:
        is_target = coalesce(col("id").isin(targets.select("user_id")), lit(False))
    with TempFileTracker() as files:
        materialized, metrics = measure(
            points.withColumn("wanted", is_target),
            count=F.count("*"),
            wanted=count_if("wanted"),
            size=F.max(length("vector")),
        )
    return Points(
        materialized,
        metrics["count"],
        metrics["wanted"],
        (metrics["size"] or 0) // 8,
        files,
    )


def build_dense_points(vectors: DataFrame, targets: DataFrame | None = None) -> Points:
    """Build points from (user_id, features).

    Constant or incomplete vectors are dropped because their correlation is undefined.
    """

    @arrow_udf("binary")
    def normalize(features: pa.Array) -> pa.Array:
        matrix = arrays.from_lists(features)
        matrix -= matrix[:, :1].copy()
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix -= matrix.mean(axis=1, keepdims=True)
        return arrays.to_packed(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))

    # The NaN check evaluates to null if an element is null, so those rows are dropped too.
    is_complete = ~array_contains("features", float("nan"))
    valid = vectors.filter(
        col("user_id").isNotNull() & is_complete & has_variance("features")
    )
    return _materialize_points(
        valid.select("user_id", normalize("features")).toDF("id", "vector"), targets
    )


def _normalize_sparse_batch(
    batch: pa.RecordBatch, common_terms: pa.Array, vocab_size: int
) -> pa.RecordBatch:
    """Centre and normalize sparse profiles without densifying their rare terms.

    Each vector holds the common terms, the rating, and two values summarizing the rare terms:
    their projection onto the all-ones direction and the residual norm. The dot product of two
    vectors is therefore an upper bound on the correlation; scoring computes the exact value.
    """
    rows, entries = arrays.flatten(batch["terms"])
    columns = pc.index_in(entries.field("term"), common_terms).fill_null(-1).to_numpy()
    weights = entries.field("weight").to_numpy()
    is_rare = columns < 0
    dense = np.zeros((len(batch), len(common_terms) + 1))
    dense[rows[~is_rare], columns[~is_rare]] = weights[~is_rare]
    dense[:, -1] = batch["rating"].to_numpy()

    rows = rows[is_rare]
    weights = weights[is_rare]
    ones_norm = np.sqrt(vocab_size - len(common_terms))
    rare_sum = np.bincount(rows, weights, len(batch))
    mean = (dense.sum(axis=1) + rare_sum) / (vocab_size + 1)
    projection = rare_sum / max(ones_norm, 1.0)
    residual_norm = np.sqrt(
        np.maximum(np.bincount(rows, weights**2, len(batch)) - projection**2, 0.0)
    )
    vectors = np.column_stack(
        [dense - mean[:, None], projection - ones_norm * mean, residual_norm]
    )
    norms = np.linalg.norm(vectors, axis=1)

    rare_entries = pa.StructArray.from_arrays(
        [entries.field("term").filter(is_rare), weights / norms[rows]],
        ["term", "weight"],
    )
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "id": batch["user_id"],
            "vector": arrays.to_packed(vectors / norms[:, None]),
            "rare": pa.ListArray.from_arrays(offsets, rare_entries),
            "rare_mean": projection / norms,
        }
    )


def build_sparse_points(
    profiles: DataFrame,
    vocabulary: DataFrame,
    targets: DataFrame | None = None,
    dense_terms: int = DENSE_TERMS,
) -> Points:
    """Build points from (user_id, terms, rating).

    Each profile is treated as a vector of one weight per vocabulary term, followed by the rating.
    """
    most_frequent = vocabulary.orderBy(desc("frequency"), "term").limit(dense_terms)
    common_terms = most_frequent.select("term").toArrow()["term"].combine_chunks()
    vocab_size = (
        len(common_terms) if len(common_terms) < dense_terms else vocabulary.count()
    )

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _normalize_sparse_batch(batch, common_terms, vocab_size)
            for batch in batches
        )

    implicit_zero = when(size("terms") < vocab_size, 0.0)
    values = concat("terms.weight", array("rating", implicit_zero))
    valid = profiles.filter(col("rating").isNotNull() & has_variance(values))
    points = valid.select("user_id", "terms", "rating").mapInArrow(
        normalize_batches, _SPARSE_SCHEMA
    )
    return _materialize_points(
        points if vocab_size > len(common_terms) else points.drop("rare", "rare_mean"),
        targets,
    )


def vector_fingerprint(vector: Column | str = "vector") -> Column:
    """Hash a vector into a deduplication key, rounding first to ignore floating-point noise."""

    @arrow_udf("binary")
    def round_vectors(packed: pa.Array) -> pa.Array:
        return arrays.to_packed(arrays.from_packed(packed).round(DEDUP_DECIMALS) + 0.0)

    return sha2(round_vectors(vector), 256)
