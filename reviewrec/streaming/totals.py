"""Stored tables that support key lookups from a micro-batch without a full scan.

Rows are written sorted by ``bucket``, a hash of their first key column. Each batch filters on its
bucket IDs, so Parquet statistics and dictionaries can skip row groups that contain none of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, zeroifnull

from reviewrec.operators.ratings import CHANNELS
from reviewrec.sources.store import Output
from reviewrec.streaming.sinks import batch_tag

NUM_BUCKETS = 1 << 16
# Above this many buckets, pruning would skip little data, so the batch scans the whole table.
MAX_LISTED_BUCKETS = 1 << 10

_TOTAL_COLUMNS = [
    "count",
    *[f"{name}_{part}" for name in CHANNELS for part in ("sum", "count")],
]


def _bucket(key: str) -> Column:
    return pmod(F.hash(key), NUM_BUCKETS)


def with_bucket(df: DataFrame, key: str) -> DataFrame:
    """Add the ``bucket`` column and sort each partition by it for writing."""
    return df.withColumn("bucket", _bucket(key)).sortWithinPartitions("bucket")


def affected_buckets_filter(batch_df: DataFrame, key: str) -> str:
    """Return a SQL predicate matching every ``bucket`` that contains a key from ``batch_df``."""
    buckets = (
        batch_df.select(_bucket(key))
        .distinct()
        .limit(MAX_LISTED_BUCKETS + 1)
        .toArrow()[0]
    )
    if len(buckets) > MAX_LISTED_BUCKETS:
        return "true"
    return (
        f"bucket IN ({', '.join(map(str, buckets.to_pylist()))})"
        if len(buckets)
        else "false"
    )


def to_total_deltas(
    df: DataFrame, *passthrough_cols: Column | str, sign: int = 1
) -> DataFrame:
    """Convert each row's three channels to `RunningMeans` deltas; ``sign=-1`` retracts the row."""
    delta_cols = [lit(sign).cast("long").alias("count")]
    for name in CHANNELS:
        delta_cols.append((sign * col(name)).alias(f"{name}_sum"))
        delta_cols.append(
            (sign * col(name).isNotNull().cast("long")).alias(f"{name}_count")
        )
    return df.select(*passthrough_cols, *delta_cols)


class RunningMeans:
    """Per-key ``count`` and channel means, stored with the sums needed for incremental updates.

    Also tracks the running minimum of each column in ``least``.
    """

    def __init__(
        self, output: Output, name: str, key: Sequence[str], least: Sequence[str] = ()
    ):
        self.key, self._least = list(key), list(least)
        self.table = output.table(name, ["bucket", *key])

    def merged(self, totals: DataFrame) -> DataFrame:
        """Aggregate partial totals by key into the stored table's schema."""
        sums = totals.groupBy(self.key).agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS],
            *[F.min(name).alias(name) for name in self._least],
        )
        means = {name: try_divide(f"{name}_sum", f"{name}_count") for name in CHANNELS}
        return with_bucket(sums.withColumns(means), self.key[0])

    def current(self, deltas: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``deltas``."""
        if self.table.latest() is None:
            return self.merged(deltas).limit(0)
        keys = deltas.select(self.key).distinct()
        return self.table.read(keys, affected_buckets_filter(deltas, self.key[0]))

    def updated(self, current_df: DataFrame, deltas: DataFrame) -> DataFrame:
        return self.merged(current_df.select(deltas.columns).union(deltas))

    def has(self, batch_id: int) -> bool:
        return self.table.is_at(batch_tag(batch_id))

    def add(
        self, deltas: DataFrame, batch_id: int, current_df: DataFrame | None = None
    ) -> None:
        """Upsert the keys in ``deltas``, unless an interrupted run already committed this batch."""
        if not self.has(batch_id):
            current_df = self.current(deltas) if current_df is None else current_df
            self.table.add(self.updated(current_df, deltas), batch_tag(batch_id))
