"""Helpers for running DuckDB queries and comparing results regardless of row order."""

import inspect
import math
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewrec.sources.store import Output
from reviewrec.sources.tables import source_locations


def query_arrow(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name, location in source_locations(data_dir).items():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{location}'")
        return connection.sql(sql).to_arrow_table()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return query_arrow(data_dir, sql).to_pandas()


def sorted_rows(
    result: DataFrame | pa.Table | pd.DataFrame | list[tuple],
) -> list[tuple]:
    """Return the rows as tuples, sorted by exactly comparable values first and then by floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    if isinstance(result, pa.Table):
        result = list(zip(*[column.to_pylist() for column in result.columns]))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(result, key=sort_key)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not _is_close(a, e, tolerance)
    ]
    assert not mismatches[:3], f"{len(mismatches)} of {len(expected)} rows differ"
    assert len(actual) == len(expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def collect_concurrently(
    jobs: Mapping[Hashable, Callable[[], DataFrame]],
) -> dict[Hashable, Future]:
    """Collect small jobs concurrently, returning a future with each job's result or exception."""
    with ThreadPoolExecutor(6) as pool:
        return {
            key: pool.submit(lambda job=job: job().toArrow())
            for key, job in jobs.items()
        }


class JobRuns:
    """Results of running several jobs on one dataset, each with its own output directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_root: Path, *jobs: Callable
    ):
        self.spark = spark
        self.folder = data_dir
        self.root = output_root
        self._results = collect_concurrently(
            {job: partial(self.run, job) for job in jobs}
        )

    def run(self, job: Callable) -> DataFrame:
        if "output_dir" in inspect.signature(job).parameters:
            return job(self.spark, self.folder, str(self.root / job.__name__))
        return job(self.spark, self.folder)

    def result(self, job: Callable) -> pd.DataFrame:
        return self._results[job].result().to_pandas()

    def stored(self, job: Callable, table_name: str) -> pd.DataFrame:
        output = Output(self.spark, str(self.root / job.__name__))
        return output.table(table_name).read().toArrow().to_pandas()
