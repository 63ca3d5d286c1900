"""Discover files in the landing folder as a stream of paths, each ingested exactly once.

Spark's file source tracks seen paths in memory, so its entries expire after a week and a table
records the ingested files. A periodic sweep picks up the files that the source skips: hidden files,
and late-arriving files with an old modification time, such as restored files.
"""

import logging
import uuid
from threading import Thread

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from mostrador.operators.joins import anti_join
from mostrador.operators.lookup import prefilter_by_keys
from mostrador.plans.warehouse import Warehouse
from mostrador.session import create_file_listing_session
from mostrador.sources.folders import SharedPath
from mostrador.sources.hidden import mirror_hidden_files
from mostrador.sources.landing import Feed
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import to_ddl
from mostrador.streaming.batches import create_batch_table

log = logging.getLogger(__name__)

SECONDS_BETWEEN_SWEEPS = 60

_FILE_RETENTION_MILLIS = 7 * 24 * 3600 * 1000
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_SCHEMA = {"path": "string", "modified_millis": "bigint"}

_Reader = DataFrameReader | DataStreamReader


def _bind_to_session(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Bind a stream from another session to ``spark``, so that its query appears in ``spark.streams``."""
    view_name = f"arrivals_{uuid.uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


class FileArrivalTracker:
    """Track the files of one ``feed`` under ``landing``, storing ingestion state in ``warehouse``."""

    def __init__(
        self, landing: str, feed: Feed, warehouse: Warehouse, files_per_batch: int
    ):
        self._spark = warehouse.spark
        self._feed = feed
        self._files_per_batch = files_per_batch
        self._landing = SharedPath(self._spark, landing).uri()
        self._mirror = f"{warehouse.root}/revealed"
        self._overdue = f"{warehouse.root}/overdue/{feed.name}"
        self._taken = create_batch_table(
            warehouse, f"stream_archivos_{feed.name}", _FILE_SCHEMA, lookup_key="path"
        )
        for folder in (self._mirror, self._overdue):
            SharedPath(self._spark, folder).make_folder()

    def _files(self, reader: _Reader, root: str) -> DataFrame:
        options = {
            "pathGlobFilter": self._feed.name_pattern,
            "recursiveFileLookup": True,
        }
        listing = reader.load(root, "binaryFile", _LISTING_SCHEMA, **options)
        feed_files = listing.filter(
            self._feed.owns(F.substr("path", F.lit(len(root) + 2)))
        )
        return feed_files.select(
            "path", F.unix_millis("modificationTime").alias("modified_millis")
        )

    def _overdue_files(self, reader: _Reader) -> DataFrame:
        return reader.schema(to_ddl(_FILE_SCHEMA)).parquet(self._overdue)

    def stream(self) -> DataFrame:
        """Return a stream of new, hidden and late-arriving files, which may contain duplicates.

        Each micro-batch has at most ``files_per_batch`` files of each kind.
        """
        listing_session = create_file_listing_session(self._spark)

        def create_reader() -> DataStreamReader:
            max_file_age = f"{_FILE_RETENTION_MILLIS}ms"
            return listing_session.readStream.options(
                maxFilesPerTrigger=self._files_per_batch, maxFileAge=max_file_age
            )

        listed_files = self._files(create_reader(), self._landing).union(
            self._files(create_reader(), self._mirror)
        )
        return _bind_to_session(
            self._spark, listed_files.union(self._overdue_files(create_reader()))
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> list[str]:
        """Record and return the paths in a materialized batch that no earlier batch ingested.

        Idempotent: a replayed batch returns the same paths.
        """
        ingested_files = prefilter_by_keys(
            self._taken.rows(before=batch_id), batch_df, "path"
        )
        self._taken.append(
            anti_join(batch_df.dropDuplicates(["path"]), ingested_files, ["path"]),
            batch_id,
        )
        return [row.path for row in self._taken.batch(batch_id).collect()]

    def sweep(self) -> None:
        """Mirror hidden files to a watched folder, and queue unseen files older than the source's ``maxFileAge``."""
        mirror_hidden_files(
            self._spark,
            f"{self._landing}/*/{self._feed.pattern}",
            self._mirror,
            levels=2,
        )
        landing_files = self._files(self._spark.read, self._landing)
        tracked_files = self._taken.rows().union(self._overdue_files(self._spark.read))
        max_modified_millis = (
            landing_files.union(tracked_files).agg(F.max("modified_millis")).first()[0]
            or 0
        )
        expired_files = landing_files.filter(
            F.col("modified_millis") < max_modified_millis - _FILE_RETENTION_MILLIS
        )
        with Scratch(self._spark) as scratch:
            late_files = scratch.keep(anti_join(expired_files, tracked_files, ["path"]))
            if not late_files.isEmpty():
                late_files.write.option(
                    "maxRecordsPerFile", self._files_per_batch
                ).parquet(self._overdue, "append")

    def keep_sweeping(self, query: StreamingQuery) -> None:
        """Sweep in a background thread until ``query`` terminates. Failed sweeps are retried at the next interval."""

        def sweep_while_active() -> None:
            while not query.awaitTermination(SECONDS_BETWEEN_SWEEPS):
                try:
                    self.sweep()
                except Exception:
                    log.exception("could not sweep %s", self._landing)

        Thread(target=sweep_while_active, daemon=True).start()
