"""Replay a stored table as a stream, to test a streaming job or rebuild its tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador.schemas import LOADED_AT
from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import new_scratch_path

NUM_WAVES = 3


def assign_waves_by_hash(*columns: str) -> Column:
    """Assign each row to a replay wave by hashing ``columns``, giving an arbitrary order."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_WAVES))


def assign_waves_by_arrival(rows: DataFrame) -> Column:
    """Assign rows to replay waves that cover equal intervals of arrival time."""
    epoch_minute = F.timestamp_diff(
        "MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), LOADED_AT
    )
    min_minute, max_minute = rows.agg(F.min(epoch_minute), F.max(epoch_minute)).first()
    return (
        F.lit(0)
        if min_minute is None
        else F.floor(
            (epoch_minute - min_minute) * NUM_WAVES / (max_minute - min_minute + 1)
        )
    )


class ReplaySource:
    """A file stream source that moves staged rows into its input directory one wave at a time."""

    def __init__(self, rows: DataFrame, wave_col: Column):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._held, self._folder = (
            new_scratch_path(self._spark, name) for name in ("held", "inbox")
        )
        rows.withColumn("wave", wave_col).write.parquet(self._held, partitionBy="wave")
        SharedPath(self._spark, self._folder).make_folder()

    def stream(self) -> DataFrame:
        return self._spark.readStream.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )

    def release(self, wave: int) -> None:
        staged_path = SharedPath(self._spark, f"{self._held}/wave={wave}")
        if staged_path.exists():
            staged_path.move_to(SharedPath(self._spark, f"{self._folder}/{wave}"))


def replay(
    release_callbacks: Sequence[Callable[[int], None]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Release each wave and process all available data, restarting the query between waves."""
    for wave in range(NUM_WAVES):
        for release in release_callbacks:
            release(wave)
        start_query().awaitTermination()
