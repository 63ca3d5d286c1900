"""Output folder and file naming helpers for tasks that write files directly."""

import uuid

from pyspark import TaskContext
from pyspark.sql import SparkSession

from mostrador.sources.folders import SharedPath


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` if it is not empty."""
    path = SharedPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.uri()


def unique_file_name(sequence: int) -> str:
    """Return a file name that is unique across task attempts and sorts by partition and sequence.

    Each task lists its files in a manifest that Spark commits, so files from failed attempts are never read.
    """
    return f"part-{TaskContext.get().partitionId():08d}-{sequence:06d}-{uuid.uuid4().hex[:12]}"
