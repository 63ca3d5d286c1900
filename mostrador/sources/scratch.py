"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized result has truncated lineage, survives executor loss, and gives the planner accurate
size statistics. Each application writes to its own subfolder, which is deleted when the
application exits.
"""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from mostrador.sources.folders import SharedPath

_managed_folders: dict[tuple[str, str | None], str] = {}
_managed_folders_lock = threading.Lock()


class _ManagedFolder(SharedPath):
    """A folder created and owned by this module, and therefore safe to delete."""

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    cache_key = (sc.applicationId, checkpoint_dir)
    with _managed_folders_lock:
        if cache_key not in _managed_folders:
            parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
            folder = _ManagedFolder(spark, f"{parent}/mostrador-{uuid.uuid4().hex}")
            folder.make_folder()
            folder.remove_at_exit()
            _managed_folders[cache_key] = folder.uri()
        return _managed_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class Scratch:
    """Context manager that stores temporary results and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        _ManagedFolder(self._spark, self._folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep the result in scratch storage until the application exits."""
    return Scratch(df.sparkSession).keep(df)
