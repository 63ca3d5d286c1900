"""Checkpoint pipeline stage results so that an interrupted run can resume."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.sources.folders import SharedPath


def _fingerprint_inputs(spark: SparkSession, paths: Sequence[str]) -> int | None:
    """Hash the path, size and modification time of every file at or under ``paths``, without opening any."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


class StageCache:
    """Parquet cache under ``folder`` for stage results derived from the files at ``inputs``.

    Each stage attempt writes to its own folder, then writes a completion marker pointing to it. Results
    are therefore never overwritten, and partial output from a failed attempt is never read.
    """

    def __init__(self, spark: SparkSession, folder: str, inputs: Sequence[str]):
        self._spark, self._folder = spark, folder
        self._inputs = _fingerprint_inputs(spark, inputs)

    def get(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's result, computing it on a cache miss. Raise ``ValueError`` if the inputs changed."""
        marker = SharedPath(self._spark, f"{self._folder}/{stage}/complete.json")
        if not (marker.exists() and marker.read_text()):
            attempt_id = uuid.uuid4().hex
            compute().write.parquet(f"{self._folder}/{stage}/{attempt_id}")
            marker.write_text(
                json.dumps({"attempt": attempt_id, "inputs": self._inputs})
            )
        metadata = json.loads(marker.read_text())
        if metadata["inputs"] != self._inputs:
            raise ValueError(
                f"{self._folder} holds the stages of other input files; choose a new folder"
            )
        return self._spark.read.parquet(f"{self._folder}/{stage}/{metadata['attempt']}")
