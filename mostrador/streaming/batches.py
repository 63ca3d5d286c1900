"""Shared streaming utilities: micro-batch execution, exactly-once appends and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador.operators.columns import Schema
from mostrador.plans.warehouse import Warehouse
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import PartitionedTable

BATCH_ID = "batch_id"
COMPACT_EVERY = 100

BatchWriter = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class BatchTable(PartitionedTable):
    """An append-only table partitioned by batch id, so a replayed batch overwrites its own partitions.

    Once ``COMPACT_EVERY`` batches have accumulated, batch n compacts them under batch id -n. Readers then
    skip the original partitions, and a later batch deletes them once batch n can no longer be replayed.
    """

    def append(self, rows: DataFrame, batch_id: int) -> None:
        if batch_id >= COMPACT_EVERY:
            self._compact(batch_id)
        rows = self._conform(rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")))
        rebalance_columns = [
            name for name in self.partition_columns if name != BATCH_ID
        ]
        self._insert(
            rows.hint("rebalance", *rebalance_columns) if rebalance_columns else rows
        )
        # Streaming queries write from a separate session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _compact(self, batch_id: int) -> None:
        partitions = self.partitions()
        last_compaction_id = max(
            [
                0,
                *(
                    -int(values[-1])
                    for values in partitions
                    if int(values[-1]) != -batch_id
                ),
            ]
        )
        if superseded := [
            values for values in partitions if 0 <= int(values[-1]) < last_compaction_id
        ]:
            superseded_df = self.read(self.partition_columns).filter(
                F.col(BATCH_ID).between(0, last_compaction_id - 1)
            )
            for values in superseded_df.distinct().collect():
                self._empty(values)
            self._drop(superseded)
        if batch_id - last_compaction_id >= COMPACT_EVERY:
            uncompacted_df = self.read().filter(
                F.col(BATCH_ID).between(last_compaction_id, batch_id - 1)
            )
            self.write_partitions(
                uncompacted_df.withColumn(BATCH_ID, F.lit(-batch_id).cast("bigint"))
            )

    def rows(self, before: int | None = None) -> DataFrame:
        """Return all appended rows. Pass the current batch id as ``before`` to read only earlier batches."""
        last_compaction_id = max(
            [0, *(-int(values[-1]) for values in self.partitions())]
        )
        is_current = ~F.col(BATCH_ID).between(0, last_compaction_id - 1)
        return self._rows_where(
            is_current if before is None else is_current & (F.col(BATCH_ID) < before)
        )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows of the currently running batch."""
        return self._rows_where(F.col(BATCH_ID) == batch_id)

    def _rows_where(self, condition: Column) -> DataFrame:
        return (
            self.read()
            .filter(condition)
            .select([name for name in self.schema if name != BATCH_ID])
        )


def create_batch_table(
    warehouse: Warehouse,
    name: str,
    schema: Schema,
    *partition_by: str,
    lookup_key: str | None = None,
) -> BatchTable:
    table_args = warehouse.place(name, {**schema, BATCH_ID: "bigint"})
    return BatchTable(*table_args, (*partition_by, BATCH_ID), lookup_key).create()


def with_staging(warehouse: Warehouse, write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` so that each micro-batch is materialized first.

    A staged batch can be read repeatedly without updating the streaming state twice, and its joins
    use adaptive query execution as in any batch job. A plain append needs neither.
    """

    def stage_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            write_batch(scratch.keep(batch_df), batch_id)

    return stage_and_write


def start_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch of new or updated rows and its id.

    The checkpoint is stored in the warehouse, because it is only valid together with that data.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
        .foreachBatch(write_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. State never expires.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its minimum and maximum batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
