"""Support for files whose names start with ``_`` or ``.``, which Spark skips even when given explicit paths.

Executors copy these files to a mirror folder with a name prefix, and readers restore the original name.
"""

import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from shutil import copyfileobj

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName
from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import Scratch
from mostrador.sources.workers import (
    create_file,
    resolve_filesystem,
    map_rows,
    open_file,
)

_MIRROR_PREFIX = "mostrador-revealed-"


def decode_original_path(path: ColumnOrName) -> Column:
    """URL-decode a path or file name reported by Spark and strip any mirror prefix."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, rf"(?<![^/]){_MIRROR_PREFIX}(?=[_.][^/]*\z)", "")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _copy(pairs: Iterator[tuple]) -> Iterator[tuple]:
    for source, target in pairs:
        temp_path = f"{target.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        with open_file(source) as source_file, create_file(temp_path) as temp_file:
            copyfileobj(source_file, temp_file)
        filesystem, path = resolve_filesystem(target)
        filesystem.move(resolve_filesystem(temp_path)[1], path)
        yield (target,)


def mirror_hidden_files(
    spark: SparkSession, pattern: str, mirror_root: str, levels: int
) -> bool:
    """Copy hidden files matching ``pattern`` to ``mirror_root``, preserving their last ``levels`` parent folders.

    Existing copies are not overwritten. Returns whether any hidden files match the pattern.
    """
    folder_pattern, _, name_pattern = pattern.rpartition("/")
    copies = {}
    for source in SharedPath(spark, f"{folder_pattern}/[_.]*").matching_files():
        *parents, name = source.split("/")
        if fnmatchcase(name, name_pattern):
            copies[source] = "/".join(
                [mirror_root, *parents[1:][-levels:], _MIRROR_PREFIX + name]
            )
    pending_copies = [
        (source, target)
        for source, target in copies.items()
        if not SharedPath(spark, target).exists()
    ]
    for folder in {target.rpartition("/")[0] for _, target in pending_copies}:
        SharedPath(spark, folder).make_folder()
    if pending_copies:
        map_rows(
            spark.createDataFrame(pending_copies, "source string, target string"),
            _copy,
            "target string",
        ).count()
    return bool(copies)


def prepare_input_paths(
    spark: SparkSession, folder: str, name_pattern: str, scratch: Scratch
) -> list[str]:
    """Mirror any hidden files in ``folder`` and return the paths to read: the folder and, if needed, its mirror."""
    folder, mirror_root = SharedPath(spark, folder).uri(), scratch.new_path()
    levels = len([part for part in folder.split("/")[1:] if part])
    has_hidden = mirror_hidden_files(
        spark, f"{folder}/{name_pattern}", mirror_root, levels
    )
    return [folder, mirror_root + "/*" * levels] if has_hidden else [folder]
