"""Baseline rating model: global mean plus user bias plus item bias."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit

from reviewrec.runtime import get_broadcast_threshold, measure

REGULARISATION = 0.18
TOLERANCE = 1e-3
MAX_ITERATIONS = 200
ROW_BYTES = 32


@dataclass(frozen=True)
class _Biases:
    """A (<kind>_id, pairs, bias) table and its statistics.

    ``size`` is in bytes, and ``step`` is the largest step of the last update before relaxation.
    """

    rows: DataFrame
    size: int
    step: float

    def joinable(self) -> DataFrame:
        df = self.rows.drop("pairs")
        return (
            broadcast(df)
            if self.size <= get_broadcast_threshold(df.sparkSession)
            else df
        )


def _update_biases(
    residuals: DataFrame,
    key_col: str,
    previous: _Biases | None,
    fixed: _Biases | None,
    shrinkage: float,
    relaxation: float,
) -> _Biases:
    """Update the user or item biases towards their optimum, holding the other side fixed."""
    residual_expr = "residual"
    if fixed:
        residuals = residuals.join(fixed.joinable(), fixed.rows.columns[0])
        residual_expr = "residual - bias"
    df = residuals.selectExpr(key_col, f"{residual_expr} AS unexplained", "0D AS old")
    if previous:
        # Union the previous biases into the same aggregation to avoid a join.
        df = df.union(previous.rows.selectExpr(key_col, "NULL", "bias"))
    step_expr = f"({shrinkage}D * avg(unexplained) - sum(old))"
    updated = df.groupBy(key_col).agg(
        expr("count(unexplained) AS pairs"),
        expr(f"sum(old) + {relaxation if previous else 1}D * {step_expr} AS bias"),
        expr(f"abs({step_expr}) AS step"),
    )
    size_bytes = expr(f"sum(octet_length({key_col}) + {ROW_BYTES})")
    materialized, metrics = measure(updated, step=F.max("step"), size=size_bytes)
    return _Biases(
        materialized.drop("step"), metrics["size"] or 0, metrics["step"] or 0.0
    )


def fit_rating_baselines(
    ratings: DataFrame,
    regularisation: float = REGULARISATION,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit user and item baselines and return (kind, id, pairs, level).

    ``level`` is the global mean plus the least-squares bias, regularised once per user-item pair.
    Users and items are solved alternately with successive over-relaxation. An exact update shrinks
    every error by 1 / (1 + regularisation), which gives both the optimal relaxation factor and an
    error bound, computed from the last steps, that guarantees every level is within ``tolerance``.
    """
    ratings, metrics = measure(
        ratings.select("user_id", "item_id", "rating"), mean=avg("rating")
    )
    mean = metrics["mean"] or 0.0
    residuals = ratings.withColumn("residual", col("rating") - mean)
    shrinkage = 1 / (1 + regularisation)
    relaxation = 2 / (1 + math.sqrt(1 - shrinkage**2))

    users = items = None
    for _ in range(MAX_ITERATIONS):
        users = _update_biases(
            residuals, "user_id", users, items, shrinkage, relaxation
        )
        items = _update_biases(
            residuals, "item_id", items, users, shrinkage, relaxation
        )
        residual_bound = (
            relaxation - 1
        ) * users.step + relaxation * shrinkage * items.step
        if residual_bound / (1 - shrinkage) <= tolerance:
            break
    else:
        raise RuntimeError(f"the biases still moved after {MAX_ITERATIONS} sweeps")

    def to_levels(kind: str, biases: _Biases) -> DataFrame:
        return biases.rows.select(lit(kind), f"{kind}_id", "pairs", mean + col("bias"))

    return (
        to_levels("user", users)
        .union(to_levels("item", items))
        .toDF("kind", "id", "pairs", "level")
    )
