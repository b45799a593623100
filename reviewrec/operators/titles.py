"""Look up product titles by item id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from reviewrec.runtime import prepare_lookup


def with_item_titles(df: DataFrame, items: DataFrame) -> DataFrame:
    """Join item titles, returning one row per metadata match; unmatched rows use the id as title.

    ``matched`` indicates whether metadata was found. A null or empty matched title becomes null.
    """
    titles = items.filter(col("item_id") != "").select(
        "item_id", nullif("title", lit("")).alias("title"), lit(True).alias("matched")
    )
    # Unlike an outer join, an inner join can split a skewed item with very many metadata rows.
    unmatched = df.join(
        prepare_lookup(titles.select("item_id").distinct()), "item_id", "left_anti"
    )
    return df.join(titles, "item_id").unionByName(
        unmatched.withColumns({"title": col("item_id"), "matched": lit(False)})
    )


def with_display_title(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add exactly one ``title`` per row: the lexicographically first non-empty one, or the id."""
    titles = (
        items.filter(col("title") != "")
        .groupBy("item_id")
        .agg(F.min("title").alias("title"))
    )
    joined = df.join(prepare_lookup(titles), "item_id", "left")
    return joined.withColumn("title", coalesce("title", "item_id"))
