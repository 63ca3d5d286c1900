"""Landing file audits that validate each CSV line and JSON object with the same rules as ingestion.

Each audit takes the ``parts`` of an archive or folder; see :mod:`mostrador.sources.landing`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.retail import store_from_file
from mostrador.operators.columns import union_by_name
from mostrador.sources.delimited import count_fields, parse_header_names, is_record
from mostrador.sources.json_arrays import parse_valid_arrays
from mostrador.sources.landing import (
    IN_PERSON_FEED,
    ONLINE_FEED,
    STORE_LINES_FEED,
    Feed,
)
from mostrador.sources.scratch import Scratch, materialize


def _is_csv() -> Column:
    return IN_PERSON_FEED.owns("file") | STORE_LINES_FEED.owns("file")


def _per_csv_feed(build_expr: Callable[[Feed], Column]) -> Column:
    """Return ``build_expr(feed)`` for the feed that the row's CSV file belongs to."""
    return F.when(IN_PERSON_FEED.owns("file"), build_expr(IN_PERSON_FEED)).otherwise(
        build_expr(STORE_LINES_FEED)
    )


def header_drift(parts: DataFrame) -> DataFrame:
    """List the CSV header layouts in each delivery, reporting missing, extra and reordered columns."""

    def build_header_struct(feed: Feed) -> Column:
        return F.struct(
            F.lit(feed.folder).alias("feed"),
            F.lit(list(feed.fields)).alias("expected"),
            parse_header_names("header", feed.separator).alias("names"),
        )

    first_record = F.min(
        F.when(is_record("value"), F.struct("split", "position", "value"))
    )["value"]
    file_headers = (
        parts.filter(_is_csv() & (F.col("size") > 0))
        .groupBy("delivery", "file")
        .agg(F.coalesce(first_record, F.lit("")).alias("header"))
        .select("delivery", _per_csv_feed(build_header_struct).alias("header"))
        .select("delivery", "header.*")
    )
    layouts = file_headers.groupBy(
        "delivery", "feed", "expected", F.array_join("names", ",").alias("layout")
    ).agg(F.count("*").alias("file_count"), F.min("names").alias("names"))

    def format_array_difference(left: str, right: str) -> Column:
        return F.array_join(F.array_sort(F.array_except(left, right)), ",")

    return layouts.select(
        "delivery",
        "feed",
        "layout",
        "file_count",
        format_array_difference("expected", "names").alias("missing_columns"),
        format_array_difference("names", "expected").alias("extra_columns"),
        (
            F.array_intersect("names", "expected")
            != F.array_intersect("expected", "names")
        ).alias("reordered"),
    )


def _count_csv_records(parts: DataFrame) -> DataFrame:
    """Count each file's records, and those with fewer or more fields than its header.

    Lines are pre-aggregated by field count, so only a few rows per file are compared with the header.
    """
    field_count = F.col("width")
    line_count = F.col("lines")
    field_count_histogram = (
        parts.filter(_is_csv() & is_record("value"))
        .groupBy(
            "file",
            _per_csv_feed(lambda feed: count_fields("value", feed.separator)).alias(
                "width"
            ),
        )
        .agg(
            F.count("*").alias("lines"),
            F.min(F.struct("split", "position")).alias("first"),
        )
        .withColumn(
            "expected", F.min_by(field_count, "first").over(Window.partitionBy("file"))
        )
    )
    return field_count_histogram.groupBy("file").agg(
        (F.sum(line_count) - 1).alias("record_count"),
        F.sum(F.when(field_count < F.col("expected"), line_count)).alias(
            "short_records"
        ),
        F.sum(F.when(field_count > F.col("expected"), line_count)).alias(
            "long_records"
        ),
    )


def file_audit(parts: DataFrame) -> DataFrame:
    """Report each file's load outcome, record count, and number of records with too few or too many fields."""
    json_objects = parse_valid_arrays(
        parts.filter(ONLINE_FEED.owns("file") & F.isnotnull("value")),
        Scratch(parts.sparkSession),
    )
    counts = union_by_name(
        _count_csv_records(parts),
        json_objects.groupBy("file").agg(F.count("fields").alias("record_count")),
    )
    outcome = (
        F.when(~ONLINE_FEED.owns("file") & ~_is_csv(), "ignored")
        .when(ONLINE_FEED.owns("file") & F.isnull("record_count"), "unreadable")
        .when(F.col("record_count") > 0, "loaded")
        .otherwise("empty")
    )
    files = parts.select("file", "delivery").distinct().join(counts, "file", "left")
    report = files.select(
        F.col("file").alias("path"),
        "delivery",
        outcome.alias("outcome"),
        *counts.columns[1:]
    )
    return report.fillna(0)


def delivery_volumes(parts: DataFrame) -> DataFrame:
    """Compare the record count of each channel and store with its previous delivery.

    Any decrease sets ``verdict`` to ``missing`` or ``shrunk`` and is reported in ``lost_records``.
    Otherwise ``verdict`` is ``new`` or ``ok``.
    """
    source = (
        F.when(
            STORE_LINES_FEED.owns("path"),
            store_from_file(F.substring_index("path", "/", -1)),
        )
        .when(ONLINE_FEED.owns("path"), ONLINE_FEED.name)
        .when(IN_PERSON_FEED.owns("path"), IN_PERSON_FEED.name)
    )
    audit = materialize(file_audit(parts))
    volumes = (
        audit.filter(source.isNotNull())
        .groupBy(
            "delivery", F.split("path", "/")[1].alias("feed"), source.alias("source")
        )
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(F.col("outcome") == "unreadable").alias("unreadable_files"),
            F.sum("record_count").alias("record_count"),
        )
    )
    previous_volumes = volumes.select(
        (F.col("delivery") + 1).alias("delivery"),
        "feed",
        "source",
        F.col("record_count").alias("previous_records"),
    )
    first_delivery = volumes.select(F.min("delivery")).scalar()
    last_delivery = audit.select(F.max("delivery")).scalar()
    count_columns = (
        "file_count",
        "unreadable_files",
        "record_count",
        "previous_records",
    )
    current_count = F.col("record_count")
    previous_count = F.col("previous_records")
    volume_status = (
        F.when((current_count == 0) & (previous_count > 0), "missing")
        .when(current_count < previous_count, "shrunk")
        .when((current_count > 0) & (previous_count == 0), "new")
        .otherwise("ok")
    )
    return (
        union_by_name(volumes, previous_volumes)
        .filter(
            (F.col("delivery") > first_delivery) & (F.col("delivery") <= last_delivery)
        )
        .groupBy("delivery", "feed", "source")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns))
        .withColumns(
            {
                "lost_records": F.greatest(previous_count - current_count, F.lit(0)),
                "verdict": volume_status,
            }
        )
    )
