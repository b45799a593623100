"""Directory utilities for the cluster's shared file system, using the Hadoop FileSystem API."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str | None], str] = {}
_run_folders_lock = threading.Lock()
_active_trackers: ContextVar[tuple[TempFileTracker, ...]] = ContextVar(
    "collecting", default=()
)


class TempFileTracker:
    """Track checkpoints and spilled tables created in a ``with`` block for later cleanup."""

    def __init__(self):
        self._removals: list[Callable[[], object]] = []

    def __enter__(self) -> TempFileTracker:
        self._token = _active_trackers.set((*_active_trackers.get(), self))
        return self

    def __exit__(self, *exc_info) -> None:
        _active_trackers.reset(self._token)

    @staticmethod
    def note(cleanup: Callable[[], object]) -> None:
        """Register a cleanup callback for newly created files with every active tracker."""
        for tracker in _active_trackers.get():
            tracker._removals.append(cleanup)

    def remove(self) -> None:
        while self._removals:
            self._removals.pop()()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_matching_entry(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether ``path`` is a directory with an entry matching the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return is_folder(spark, path) and len(fs.listStatus(hadoop_path, glob_filter)) > 0


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def get_run_folder(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``; it goes when the JVM ends.

    Also makes sure that ``DataFrame.checkpoint`` has somewhere to write.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, spark.conf.get(CHECKPOINT_SETTING, None))
    with _run_folders_lock:
        if key not in _run_folders:
            root = qualify_path(spark, _get_checkpoint_root(spark))
            folder = f"{root}/reviewrec-{uuid.uuid4().hex}"
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            if not (sc.getCheckpointDir() or "").startswith(root):
                sc.setCheckpointDir(folder)
            _run_folders[key] = folder
        return _run_folders[key]


def checkpoint(df: DataFrame) -> DataFrame:
    """Return a reliable checkpoint of ``df``. Its files are deleted on JVM exit."""
    get_run_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    fs, hadoop_path = _resolve_hadoop_path(df.sparkSession, checkpoint_path)
    fs.deleteOnExit(hadoop_path)
    TempFileTracker.note(lambda: fs.delete(hadoop_path, True))
    return checkpointed_df


class ScratchPath:
    """A unique temporary path in the run directory that the caller can delete before JVM exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.path = f"{get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
