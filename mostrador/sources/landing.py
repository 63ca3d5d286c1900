"""Landing folder feed definitions, and utilities to read and unpack archived deliveries."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName
from mostrador.operators.columns import union_by_name
from mostrador.schemas import LINE_FIELDS, PURCHASE_FIELDS
from mostrador.sources.delimited import LINE_END_PATTERN
from mostrador.sources.folders import SharedPath
from mostrador.sources.hidden import decode_original_path, mirror_hidden_files
from mostrador.sources.json_arrays import PART_DELIMITER, to_text_parts
from mostrador.sources.scratch import new_scratch_path
from mostrador.sources.workers import create_file, resolve_filesystem, map_rows


@dataclass(frozen=True)
class Feed:
    """A set of source files matching the glob ``pattern``.

    The pattern is either absolute or relative to a delivery folder. ``separator`` is None for JSON.
    """

    name: str
    pattern: str
    separator: str | None
    fields: tuple[str, ...]

    @property
    def folder(self) -> str:
        return self.pattern.rpartition("/")[0]

    @property
    def name_pattern(self) -> str:
        return self.pattern.rpartition("/")[2]

    def owns(self, path: ColumnOrName) -> Column:
        """Check whether an archive path, ``<delivery>/<folder>/<file>``, matches this feed's pattern."""
        regex = re.escape(self.pattern).replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
        return F.rlike(path, F.lit(rf"\A[^/]+/{regex}\z"))


IN_PERSON_FEED = Feed("Presencial", "compras/Presencial*.csv", ";", PURCHASE_FIELDS)
ONLINE_FEED = Feed("Online", "compras/Online*.json", None, PURCHASE_FIELDS)
STORE_LINES_FEED = Feed("detalles", "detalles/*.csv", "|", LINE_FIELDS)


class Feeds(NamedTuple):
    """The three source feeds of a load."""

    in_person: Feed = IN_PERSON_FEED
    online: Feed = ONLINE_FEED
    lines: Feed = STORE_LINES_FEED

    def with_patterns(self, **patterns: str) -> "Feeds":
        """Return a copy with the given glob patterns overridden, e.g. ``lines="lineas/*.csv"``."""
        return self._replace(
            **{
                name: replace(getattr(self, name), pattern=glob)
                for name, glob in patterns.items()
            }
        )


def split_archive_files(archive: DataFrame) -> DataFrame:
    """Split each ``content`` the same way as the file readers: CSV by line and JSON on braces.

    Returns ``delivery`` and the columns of :func:`to_text_parts`, with the archive path as ``file``.
    Every file yields at least one row; ``value`` is null if the file matches no feed.
    """
    is_csv = IN_PERSON_FEED.owns("path") | STORE_LINES_FEED.owns("path")
    text = F.regexp_replace("content", r"\A\x{FEFF}", "")
    parts = F.when(is_csv, F.split(text, LINE_END_PATTERN)).when(
        ONLINE_FEED.owns("path"), F.split(text, re.escape(PART_DELIMITER))
    )
    files_df = archive.withColumns(
        {"size": F.octet_length("content"), "split": F.lit(0), "file": F.col("path")}
    )
    return files_df.select(
        "file",
        "delivery",
        "size",
        "split",
        F.posexplode_outer(parts).alias("position", "value"),
    )


def read_folder_parts(spark: SparkSession, root: str) -> DataFrame:
    """Read a folder of deliveries in the format of :func:`split_archive_files`, with no limit on file size.

    Deliveries are the subfolders of ``root``, sorted by name and numbered from 1.
    """
    root_path = SharedPath(spark, root)
    mirror_uri = new_scratch_path(spark, "revealed")
    deliveries = F.lit(sorted(root_path.names(folders_only=True))).cast("array<string>")
    mirrored = [
        mirror_hidden_files(
            spark, f"{root_path.uri()}/*/{feed.pattern}", mirror_uri, levels=2
        )
        for feed in Feeds()
    ]

    def read_parts(base_uri: str) -> Iterator[DataFrame]:
        def to_relative_path(path_col: str) -> Column:
            return F.substr(
                decode_original_path(path_col), F.lit(len(base_uri) + 2)
            ).alias("file")

        # Scans return no rows for empty files, so get the file names from Spark's file listing.
        input_files = spark.read.text(base_uri, recursiveFileLookup=True).inputFiles()
        uris_df = spark.createDataFrame(
            [(uri.replace(":///", ":/", 1),) for uri in input_files], "uri string"
        )
        yield uris_df.select(to_relative_path("uri"))
        for feed in Feeds():
            line_sep = None if feed.separator else PART_DELIMITER
            text_df = spark.read.text(
                base_uri,
                lineSep=line_sep,
                pathGlobFilter=feed.name_pattern,
                recursiveFileLookup=True,
            )
            yield to_text_parts(text_df).withColumn(
                "file", to_relative_path("file")
            ).filter(feed.owns("file"))

    base_uris = [root_path.uri(), mirror_uri] if any(mirrored) else [root_path.uri()]
    parts_df = union_by_name(
        *(df for base_uri in base_uris for df in read_parts(base_uri))
    )
    return parts_df.withColumn(
        "delivery",
        F.array_position(deliveries, F.substring_index("file", "/", 1)).cast("int"),
    )


def _write_files(folder: str, rows: Iterator[tuple]) -> Iterator[tuple]:
    filesystem, root = resolve_filesystem(folder)
    if (
        folder.startswith("file:")
        and filesystem.get_file_info(root).type == fs.FileType.NotFound
    ):
        raise OSError(f"{folder} is not shared with this executor")
    for path, content in rows:
        if ".." in path.split("/"):
            raise ValueError("an archived path leads out of the landing folder")
        filesystem.create_dir(f"{root}/{path}".rpartition("/")[0])
        with create_file(f"{folder}/{path}") as file:
            file.write(content)
        yield (path,)


def unpack_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to ``<folder>/<path>`` from the executors.

    Writes are idempotent, so task retries are safe. ``folder`` must be on a file system that
    PyArrow supports; the job fails if an executor cannot access it.
    """
    target = SharedPath(files_df.sparkSession, folder)
    target.make_folder()
    binary_df = files_df.select("path", F.col("content").cast("binary"))
    map_rows(
        binary_df, partial(_write_files, target.uri()), "path string"
    ).write.format("noop").mode("append").save()


def unpack_delivery(
    archive: DataFrame, delivery: int, folder: str, feeds: Feeds = Feeds()
) -> str:
    """Unpack one archived delivery, placing its feed folders directly under ``folder``."""
    for feed_folder in {feed.folder for feed in feeds}:
        SharedPath(archive.sparkSession, f"{folder}/{feed_folder}").make_folder()
    files_df = archive.filter(F.col("delivery") == delivery)
    unpack_files(
        files_df.withColumn("path", F.regexp_replace("path", r"\A[^/]*/", "")), folder
    )
    return folder
