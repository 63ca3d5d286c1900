"""Reader for delimited files whose headers differ from file to file.

Spark's reader applies one header to every file by position, which silently swaps reordered
columns and drops added ones. This module reads records by position and then maps them to their
own file's header, using a single splittable scan regardless of the number of layouts and files.
"""

import io
import re
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName, as_column
from mostrador.functions.text import snake_case_text
from mostrador.sources.hidden import decode_original_path, prepare_input_paths
from mostrador.sources.scratch import Scratch
from mostrador.sources.workers import resolve_filesystem, map_rows

FILE_PATH = "_file_path"
FILE_NAME = "_file_name"

# These patterns match how Spark's CSV reader detects line endings and non-blank lines.
LINE_END_PATTERN = r"\r\n?|\n"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"

# Explicit file paths are listed a second time if any header has more fields than this.
_TYPICAL_FIELD_COUNT = 64


def is_record(line: ColumnOrName) -> Column:
    """Check that a line has more than spaces, tabs and control characters. The first record is the header."""
    return F.rlike(line, F.lit(_NON_BLANK_PATTERN))


def _build_separator_pattern(separator: str) -> str:
    """Build a regex matching unquoted separators, i.e. those followed by an even number of quotes."""
    return re.escape(separator) + r'(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'


def parse_header_names(header: ColumnOrName, separator: str) -> Column:
    """Parse a header line into normalized field names, in file order."""
    names = F.split(header, _build_separator_pattern(separator))
    return F.transform(
        names, lambda name: snake_case_text(F.regexp_replace(name, r'\A"(.*)"\z', "$1"))
    )


def count_fields(line: ColumnOrName, separator: str) -> Column:
    """Count the fields in a line, including empty ones. Separators inside quotes are ignored."""
    line = as_column(line)
    quoted_field = rf'(?<![^{re.escape(separator)}])"[^"]*+"'
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, quoted_field, "")
    ).otherwise(line)
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(separator))) + 1


def _read_header_lines(uris: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each file's URI and header without reading the rest. Files with no header are skipped."""
    for (uri,) in uris:
        filesystem, path = resolve_filesystem(unquote(uri))
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace"
        ) as lines:
            header = next(
                (line for line in lines if re.search(_NON_BLANK_PATTERN, line)), None
            )
        if header is not None:
            yield uri, header.removesuffix("\n")


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str,
    name_pattern: str = "*",
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read a folder or a list of files as untrimmed strings, with one column per field found in any header.

    Names are converted to snake case. Empty and missing fields are null, and extra fields are dropped.
    Each row also gets its file's ``_file_path``, as a URI, and its original ``_file_name``. The result
    is valid for the lifetime of ``scratch``, or of the application if none is given.
    """
    scratch = scratch or Scratch(spark)

    def read_by_position(field_count: int) -> DataFrame:
        # With an extra column left unread, Spark pads short records instead of treating each as malformed.
        schema = ", ".join(f"_{position} string" for position in range(field_count + 1))
        return spark.read.csv(
            list(paths),
            schema,
            separator,
            header=True,
            escape='"',
            pathGlobFilter=name_pattern,
        )

    if isinstance(paths, str):
        paths, raw_records = (
            prepare_input_paths(spark, paths, name_pattern, scratch),
            None,
        )
        listing = (
            spark.read.format("binaryFile")
            .load(paths, pathGlobFilter=name_pattern)
            .select("_metadata.file_path")
        )
    else:
        # Each reader looks up explicit paths one by one, so reuse the CSV reader's listing for the headers.
        raw_records = read_by_position(_TYPICAL_FIELD_COUNT)
        uris = pa.array(
            [uri.replace(":///", ":/", 1) for uri in raw_records.inputFiles()],
            pa.string(),
        )
        listing = spark.createDataFrame(pa.table({FILE_PATH: uris}))
    headers = map_rows(
        listing, _read_header_lines, f"{FILE_PATH} string, header string"
    )
    parsed_headers = scratch.keep(
        headers.select(
            FILE_PATH, parse_header_names("header", separator).alias("names")
        )
    )
    header_names, last_position = (
        parsed_headers.select(F.posexplode("names"))
        .agg(F.collect_set("col"), F.max("pos"))
        .first()
    )
    column_names = sorted(set(header_names) - {"", FILE_PATH, FILE_NAME})
    field_count = (last_position or 0) + 1

    layouts = parsed_headers.select(
        FILE_PATH,
        decode_original_path(F.substring_index(FILE_PATH, "/", -1)).alias(FILE_NAME),
        F.array(*(F.array_position("names", name) - 1 for name in column_names)).alias(
            "positions"
        ),
    )

    if raw_records is None or field_count > _TYPICAL_FIELD_COUNT:
        raw_records = read_by_position(field_count)
    fields = F.array(*raw_records.columns[:field_count]).alias("fields")
    records = raw_records.select(F.col("_metadata.file_path").alias(FILE_PATH), fields)
    return records.join(layouts, FILE_PATH).select(
        *(
            F.get("fields", F.col("positions")[index].cast("int")).alias(name)
            for index, name in enumerate(column_names)
        ),
        FILE_PATH,
        FILE_NAME,
    )
