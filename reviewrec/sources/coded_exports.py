"""Integer-encoded CSV exports and the dictionaries that decode them.

Both are committed in the same table version, so a failed job cannot pair new codes with stale ids.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reviewrec.operators.dictionaries import Codes
from reviewrec.runtime import run_in_parallel
from reviewrec.sources.store import StoredTable

_DICTIONARY_SCHEMA = "kind string, id string, idx int"


@dataclass(frozen=True)
class EncodedExport:
    """A committed export and its dictionaries. ``files`` is the path of the CSV directory."""

    files: str
    dictionaries: DataFrame

    @staticmethod
    def open(table: StoredTable) -> EncodedExport:
        version = table.latest()
        if version is None:
            raise FileNotFoundError(f"no finished export at {table.path}")
        reader = table.spark.read.schema(_DICTIONARY_SCHEMA)
        return EncodedExport(
            f"{version.path}/csv", reader.parquet(f"{version.path}/dictionaries")
        )

    @staticmethod
    def publish(
        table: StoredTable,
        codes: Codes,
        write_fn: Callable[[DataFrame, str], None],
        df: DataFrame,
    ) -> EncodedExport:
        """Encode ``df`` and write it with ``write_fn``, replacing the previous export."""

        def write_export(path: str) -> None:
            run_in_parallel(
                table.spark,
                lambda: write_fn(codes.encode(df), f"{path}/csv"),
                lambda: codes.entries.write.parquet(f"{path}/dictionaries"),
            )

        table.publish(write_export)
        return EncodedExport.open(table)
