"""Versioned result tables with atomic replace, append and upsert.

Each write goes to a new numbered subdirectory and becomes visible only once its commit marker
exists. An interrupted job leaves an uncommitted directory, which readers ignore. Nothing is
overwritten, renamed or deleted, so commits are also atomic on object stores. Each table supports
only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, xxhash64
from pyspark.sql.types import StructType

from reviewrec import folders
from reviewrec.operators.numbering import top_rows
from reviewrec.runtime import estimate_scan_bytes

COMMIT_MARKER = "_COMMITTED"
MAX_PENDING_UPSERTS = 16
VERSION_GLOB = "[0-9]" * 10 + "-{full,part}*"

_VERSION_PATTERN = re.compile(r"(\d{10})-(full|fold|part)(?:-(.+))?")


@dataclass(frozen=True)
class Version:
    """A table version created by a single write. ``tag`` identifies its source.

    ``kind`` is 'full' (a snapshot that supersedes all earlier versions), 'fold' (a compaction that
    supersedes all versions since the last snapshot) or 'part' (a delta that supersedes none).
    """

    number: int
    kind: str
    tag: str | None
    path: str

    @property
    def full(self) -> bool:
        return self.kind == "full"


def content_checksum(*dfs: DataFrame) -> str:
    """Compute a checksum for tagging derived tables, independent of row order and partitioning."""
    hash_dfs = [
        df.select(xxhash64(*df.columns, *map(isnull, df.columns)).alias("h"))
        for df in dfs
    ]
    hash_sum = F.sum(col("h").cast("decimal(28)"))
    count, checksum = (
        reduce(DataFrame.union, hash_dfs).agg(F.count("*"), hash_sum).first()
    )
    return f"{count}x{int(checksum or 0) % 2**64:016x}"


class StoredTable:
    """A versioned Parquet table. If ``key`` is given, added rows are upserted on that key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | None = None

    def _attempts(self) -> list[Version]:
        matches = map(
            _VERSION_PATTERN.fullmatch, folders.list_folder(self.spark, self.path)
        )
        return [
            Version(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _is_committed(self, version: Version) -> bool:
        return folders.exists(self.spark, f"{version.path}/{COMMIT_MARKER}")

    def latest(self) -> Version | None:
        return next(filter(self._is_committed, reversed(self._attempts())), None)

    def live_versions(self) -> list[Version]:
        """Return the versions that make up the current table, oldest first. No others are read."""
        live = []
        for version in reversed(self._attempts()):
            is_compacted = live and live[-1].kind == "fold" and not version.full
            if not is_compacted and self._is_committed(version):
                live.append(version)
                if version.full:
                    break
        return live[::-1]

    def is_at(self, tag: str) -> bool:
        """Return whether the latest committed version has the given ``tag``."""
        latest = self.latest()
        return latest is not None and latest.tag == tag

    def publish(
        self,
        write_fn: Callable[[str], None],
        kind: str = "full",
        tag: str | None = None,
    ) -> str:
        """Write a new version in any format with ``write_fn``, commit it and return its path."""
        next_number = (
            max((version.number for version in self._attempts()), default=0) + 1
        )
        name = "-".join(filter(None, [f"{next_number:010d}", kind, tag]))
        path = f"{self.path}/{name}"
        write_fn(path)
        folders.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        return path

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table contents with ``rows`` and read the new version back."""
        self._schema = rows.schema
        return self._open(self.publish(rows.write.parquet, tag=tag))

    def reuse_or_build(self, build_fn: Callable[[], DataFrame], tag: str) -> DataFrame:
        """Return the stored rows if the latest commit has ``tag``; otherwise rebuild the table."""
        return self.read() if self.is_at(tag) else self.replace(build_fn(), tag)

    def add(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append ``rows``, or upsert them if the table has a key.

        The new version contains only the given rows. If too many upserts are pending, they are
        first compacted into one version to keep reads cheap.
        """
        self._schema = rows.schema
        if self.key and len(live := self.live_versions()) > MAX_PENDING_UPSERTS:
            self._fold(live[0], live[1:])
        self.publish(rows.write.parquet, "part", tag)

    def _fold(self, base: Version, pending: list[Version]) -> None:
        """Compact pending upserts, merging them into the base only once they are large enough.

        The threshold is the geometric mean of the base size and the size of the new upserts. At
        that point, rewriting the same changes in every compaction costs about as much as
        rewriting the table.
        """

        def estimate_bytes(versions: list[Version]) -> int:
            return estimate_scan_bytes(
                self._open(*[version.path for version in versions])
            )

        deltas = [version for version in pending if version.kind == "part"]
        if base.full and estimate_bytes(pending) ** 2 < estimate_bytes(
            [base]
        ) * estimate_bytes(deltas):
            self.publish(
                self._newest(self._numbered(pending)).write.parquet,
                "fold",
                deltas[-1].tag,
            )
        else:
            self.replace(self.read(), deltas[-1].tag)

    def _numbered(self, versions: list[Version]) -> DataFrame:
        dfs = [
            self._open(v.path).withColumn("_version", lit(v.number)) for v in versions
        ]
        return reduce(DataFrame.union, dfs)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        latest_df = top_rows(versioned_df, self.key, [desc("_version")], 1, "_age")
        return latest_df.drop("_version", "_age")

    def last_added(self) -> DataFrame:
        """Read only the rows written in the latest committed version."""
        return self._open(self.latest().path)

    def read(self, keys_df: DataFrame | None = None, where: str = "true") -> DataFrame:
        """Read the current rows whose key satisfies ``where`` and matches ``keys_df``, if given."""
        live = self.live_versions()
        if not live:
            raise FileNotFoundError(f"no finished version of the table at {self.path}")

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = rows.filter(where)
            if keys_df is None:
                return rows
            return rows.join(keys_df, keys_df.columns, "left_semi").select(rows.columns)

        if not self.key or len(live) == 1:
            return apply_filters(self._open(*[version.path for version in live]))
        base_df = apply_filters(self._open(live[0].path))
        upserts_df = apply_filters(self._numbered(live[1:]))
        latest_df = self._newest(upserts_df) if len(live) > 2 else upserts_df
        upsert_keys_df = upserts_df.select(
            [col(name).alias(f"_{name}") for name in self.key]
        )
        join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in self.key]
        return base_df.join(upsert_keys_df, join_condition, "left_anti").union(
            latest_df.select(base_df.columns)
        )

    def read_with_origin(self, name: str) -> DataFrame:
        """Read a table without a key, adding a boolean column ``name`` that flags appended rows."""
        base_path, *delta_paths = [version.path for version in self.live_versions()]
        base_df = self._open(base_path).withColumn(name, lit(False))
        return (
            base_df.union(self._open(*delta_paths).withColumn(name, lit(True)))
            if delta_paths
            else base_df
        )

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.latest() else self.spark.createDataFrame([], schema)

    def _open(self, *paths: str) -> DataFrame:
        if self._schema is None:
            self._schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)


class Output:
    """A job's output directory. Defaults to a temporary one that lasts until the application ends."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else folders.ScratchPath(spark, "output").path
        )

    def within(self, name: str) -> Output:
        return Output(self.spark, f"{self.folder}/{name}")

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table ``name`` with ``rows`` and read the new version back."""
        return self.table(name).replace(rows)

    def export(
        self, name: str, write_fn: Callable[[DataFrame, str], None], rows: DataFrame
    ) -> str:
        """Replace the export ``name`` by writing ``rows`` with ``write_fn``; return its path."""
        return self.table(name).publish(lambda path: write_fn(rows, path))
