"""Run Python functions over partitions in bounded memory, and access shared storage from executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import new_scratch_path

_INPUT_BATCH_ROWS = 256
_OUTPUT_BATCH_ROWS = 4096
_OUTPUT_BATCH_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()
_ship_library_lock = threading.Lock()


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_library_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent.parent
        if (
            package_dir.is_dir()
        ):  # Otherwise it was imported from an archive that spark-submit already distributed.
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            zip_path = SharedPath(
                spark, f"{new_scratch_path(spark, package_dir.name)}.zip"
            )
            zip_path.write_bytes(zip_buffer.getvalue())
            sc.addPyFile(zip_path.uri())
        _shipped_app_ids.add(sc.applicationId)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _INPUT_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, _INPUT_BATCH_ROWS).columns
                ),
                strict=True,
            )


def _size(value: object) -> int:
    if isinstance(value, np.ndarray):
        return value.nbytes
    return len(value) if isinstance(value, bytes | str) else 8


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch(
        [pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)],
        schema=schema,
    )


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's row tuples; it must yield tuples matching the DDL ``output_schema``.

    Rows are transferred as Arrow batches. Output batches are flushed by size and row count, so memory
    stays bounded regardless of how many rows a single input row produces.
    """
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(_size, row))
            if buffer_bytes >= _OUTPUT_BATCH_BYTES or len(buffer) >= _OUTPUT_BATCH_ROWS:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(transform, output_schema)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's DDL type, for declaring pass-through columns in an output schema."""
    return df.schema[column].dataType.simpleString()


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path. ``file:`` paths must be mounted on every executor."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on mounted file systems and range reads otherwise."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)
