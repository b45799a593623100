"""Load a job's input tables and validate them against their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewrec import folders
from reviewrec.operators.ratings import PAIR, distinct_user_ids
from reviewrec.runtime import spread
from reviewrec.sources import csv_files
from reviewrec.sources.schemas import (
    SOURCE_SCHEMAS,
    declared_columns,
    require_columns,
    with_declared_types,
)
from reviewrec.sources.store import VERSION_GLOB, StoredTable

# A directory containing <table>.parquet, or a mapping from table name to path or DataFrame.
Inputs = str | os.PathLike | Mapping[str, str | DataFrame]

_CSV_READERS = {
    "reviews": csv_files.read_reviews,
    "product_metadata": csv_files.read_items,
    "sentiment_lexicon": csv_files.read_lexicon,
    "stored_scores": csv_files.read_scores,
    "stored_factors": csv_files.read_user_factors,
}

# Key columns used to merge upserts when reading a stored table.
_UPSERT_KEYS = {"profiles": ["user_id"], "stored_scores": PAIR}


def source_locations(folder: str | os.PathLike) -> dict[str, str]:
    return {
        name: f"{os.fspath(folder).rstrip('/')}/{name}.parquet"
        for name in SOURCE_SCHEMAS
    }


class Tables:
    """Loads each input table on first use and reuses the DataFrame.

    A location can be a CSV or Parquet file, a directory of such files, or a `StoredTable` in
    either format. Only committed data is read from stored tables.
    """

    def __init__(self, spark: SparkSession, inputs: Inputs):
        self.spark = spark
        self._sources = (
            dict(inputs) if isinstance(inputs, Mapping) else source_locations(inputs)
        )
        self._opened = {
            name: src
            for name, src in self._sources.items()
            if isinstance(src, DataFrame)
        }

    def has(self, name: str) -> bool:
        return name in self._sources

    def replacing(self, **overrides: str | None) -> Tables:
        """Return a copy with the given table locations overridden; None removes a table."""
        sources = {**self._sources, **self._opened, **overrides}
        return Tables(
            self.spark, {name: src for name, src in sources.items() if src is not None}
        )

    def location(self, name: str) -> str | None:
        """Return the table's path, or None if it was provided as a DataFrame."""
        if name not in self._sources:
            raise ValueError(f"no location was given for the table {name}")
        source = self._sources[name]
        return None if isinstance(source, DataFrame) else os.fspath(source).rstrip("/")

    def whole(self, name: str, *required: str) -> DataFrame:
        """Return the full table after validating ``required`` (default: all declared columns)."""
        if name not in self._opened:
            self._opened[name] = self._open(name, self.location(name))
        require_columns(self._opened[name], declared_columns(name, *required), name)
        return self._opened[name]

    def select(self, name: str, *columns: str) -> DataFrame:
        """Select ``columns`` (default: all declared columns), cast to their declared types."""
        return with_declared_types(
            self.whole(name, *columns), declared_columns(name, *columns)
        )

    def _open(self, name: str, location: str) -> DataFrame:
        stored_table = StoredTable(self.spark, location, _UPSERT_KEYS.get(name, ()))
        is_versioned = folders.has_matching_entry(self.spark, location, VERSION_GLOB)
        if is_versioned and (version := stored_table.latest()):
            location = version.path
        if not location.endswith(".csv") and not folders.has_matching_entry(
            self.spark, location, "*.csv"
        ):
            return (
                stored_table.read()
                if is_versioned
                else self.spark.read.parquet(location)
            )
        if name not in _CSV_READERS:
            raise ValueError(f"the table {name} has no CSV form")
        return _CSV_READERS[name](self.spark, location)

    def is_parquet_folder(self, name: str) -> bool:
        """Return whether the table is a plain Parquet directory, usable as a streaming source."""
        location = self.location(name)
        return (
            location is not None
            and folders.is_folder(self.spark, location)
            and not location.endswith(".csv")
            and not any(
                folders.has_matching_entry(self.spark, location, p)
                for p in ("*.csv", VERSION_GLOB)
            )
        )

    def ratings(self) -> DataFrame:
        """Return (user_id, item_id, rating) for every review."""
        return self.select("reviews", "user_id", "item_id", "rating")

    def texts(self, *columns: str) -> DataFrame:
        """Return each review's ids, rating and given text columns, repartitioning small inputs."""
        reviews = self.select(
            "reviews", "review_id", "user_id", "item_id", "rating", *columns
        )
        return spread(reviews, "review_id")

    def names(self) -> DataFrame:
        return self.select("reviews", "review_id", "user_id", "user_name")

    def lexicon(self) -> DataFrame:
        return self.select("sentiment_lexicon")

    def items(self) -> DataFrame:
        return self.select("product_metadata")

    def scores(self) -> DataFrame:
        return self.select("stored_scores")

    def factors(self) -> DataFrame:
        """Return the stored user factors as (user_id, features)."""
        return csv_files.factor_vectors(self.whole("stored_factors"))

    def deliveries(self) -> DataFrame:
        """Return delivered files as (file_id, csv_text), deduplicated by ``file_id``."""
        files = spread(self.select("review_files", "file_id", "csv_text"), "file_id")
        return files.dropDuplicates(["file_id"])

    def requesters(self) -> DataFrame:
        """Return the distinct non-null user ids in the requests, materialized for joining."""
        return distinct_user_ids(self.select("recommendation_requests", "user_id"))
