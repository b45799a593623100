"""Expressions for dense vectors stored as array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_size,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from reviewrec.functions.expressions import bind_once


def total(vector: Column | str) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product in double precision, regardless of the element type."""
    return total(zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column | str) -> Column:
    sum_squares = aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    return sqrt(sum_squares)


def has_variance(vector: Column | str) -> Column:
    """Return true unless ``vector`` is constant, in which case correlation is undefined."""
    return array_max(vector) > array_min(vector)


def center_and_normalize(vector: Column | str) -> Column:
    """Mean-center ``vector`` and scale it to unit length, returning null if it is constant.

    The dot product of two such vectors is the Pearson correlation of the originals.
    """
    mean = try_divide(total(vector), array_size(vector))
    centered = bind_once(
        mean, lambda bound_mean: transform(vector, lambda x: x - bound_mean)
    )

    def normalize(values: Column) -> Column:
        return bind_once(
            norm(values), lambda l2: transform(values, lambda x: try_divide(x, l2))
        )

    return when(has_variance(vector), bind_once(centered, normalize))
