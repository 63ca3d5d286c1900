"""Spark session configuration for tests."""

# Tuned for small local datasets, where checksum files, file listing jobs and on-disk state only add overhead.
LOCAL_SETTINGS = {
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.buffer.pageSize": "2m",
    # Even a table of a few megabytes has dozens of monthly partitions, so limit AQE coalescing to write on all cores.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}
