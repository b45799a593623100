"""General-purpose column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_from_unix_date,
    explode,
    from_json,
    lit,
    pmod,
    rint,
    sqrt,
    transform,
    trunc,
    unix_micros,
    when,
)

# Compare scores at nine decimal places so floating-point noise does not affect ordering.
SCORE_SCALE = 1e9

MICROSECONDS_PER_DAY = 86_400_000_000


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quantize_score(value: Column | str) -> Column:
    """Scale ``value`` by `SCORE_SCALE` and round it for sorting and comparison."""
    return rint(as_column(value) * SCORE_SCALE)


def is_below(value: Column | str, threshold: float) -> Column:
    return quantize_score(value) < round(threshold * SCORE_SCALE)


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def root_mean_square(value: Column) -> Column:
    """Aggregate the non-null values to their root mean square, or null if there are none."""
    return sqrt(avg(value * value))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    days = (micros - pmod(micros, MICROSECONDS_PER_DAY)) / MICROSECONDS_PER_DAY
    return trunc(date_from_unix_date(days.cast("int")), "month")


def typed_literal(value: Any, ddl: str) -> Column:
    """Build a nested literal of type ``ddl``, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), ddl)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it repeatedly in its lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive projection so downstream filters reuse it instead of recomputing it."""
    return explode(array(value))
