"""Row numbering and top-N selection without moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from reviewrec.runtime import prepare_lookup, materialize

HISTOGRAM_BUCKETS = 4096
SORTABLE_ROWS = 1_000_000


def get_window_group_limit(frame: DataFrame) -> int:
    """Return the largest per-group row limit that Spark applies before the shuffle."""
    return int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def top_rows(
    frame: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "rank",
    after_join: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark limits each group to ``n`` rows before the shuffle, so skewed groups add no extra cost.
    Above the window group limit threshold, this falls back to `with_row_numbers`.

    Set ``after_join`` if ``frame`` was joined on a group column that may be skewed. This forces a
    separate shuffle for the window; reusing the join's partitioning would put all rows of a
    skewed key back in one partition before the limit is applied.
    """
    if n <= get_window_group_limit(frame):
        partition_keys = [xxhash64(*group), struct(*group)] if after_join else group
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return frame.withColumn(name, F.row_number().over(window)).filter(
            col(name) <= n
        )
    ranked = with_row_numbers(frame, group, order, name).filter(col(name) <= n)
    return ranked.withColumn(name, col(name).cast("int"))


def with_row_numbers(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number all rows of each group from 1, like ``row_number``, for groups of any size.

    Rows are range-partitioned, so a large group spans many tasks. A row's number is its position
    within its group and partition, plus the group's row count in all preceding partitions.
    """
    # The materialized row id breaks ties between identical rows and is stable across retries.
    with_ids = materialize(frame.withColumn("_serial", monotonically_increasing_id()))
    sort_keys = [*group, *order, "_serial"]
    partitioned = materialize(
        with_ids.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    offset_keys = [*group, "_part"]
    running_count = F.sum("_rows").over(Window.partitionBy(*group).orderBy("_part"))
    offsets = (
        partitioned.groupBy(offset_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .withColumn("_add", running_count - col("_last"))
        .select("_add", *[col(c).alias(f"_of{c}") for c in offset_keys])
    )
    join_condition = [col(c).eqNullSafe(col(f"_of{c}")) for c in offset_keys]
    row_number = (col("_serial") + col("_add")).alias(name)
    return partitioned.join(prepare_lookup(offsets), join_condition).select(
        *frame.columns, row_number
    )


def select_first_n_rows(
    frame: DataFrame,
    n: int,
    order_by: str = "review_id",
    sortable_rows: int = SORTABLE_ROWS,
) -> DataFrame:
    """Return the first ``n`` rows ordered by a unique integer column, adding ``position``.

    A sorted limit sends ``n`` rows from every partition to one task. To reduce that input,
    histograms of the column first find an upper bound, which is pushed down to the scan.
    """
    key = col(order_by)
    row_count, low, high = frame.agg(count(key), F.min(key), F.max(key)).first()
    preceding_count = 0
    while row_count > n + sortable_rows and low < high:
        bucket_width = max(1, (high - low) // HISTOGRAM_BUCKETS)
        buckets = (
            frame.filter(key.between(low, high))
            .groupBy(expr(f"{order_by} div {bucket_width}").alias("bucket"))
            .agg(count("*"), F.min(key), F.max(key))
        )
        for _, bucket_rows, low, high in sorted(buckets.collect()):
            if preceding_count + bucket_rows >= n:
                break
            preceding_count += bucket_rows
        row_count = preceding_count + bucket_rows
        frame = frame.filter(key <= high)
    if n > sortable_rows:
        ranked = with_row_numbers(frame, [], [key], "position").filter(
            col("position") <= n
        )
        return ranked.withColumn("position", col("position").cast("int"))
    first_rows = frame.orderBy(key).limit(n)
    return first_rows.withColumn("position", F.row_number().over(Window.orderBy(key)))
