"""Ingest landing files into bronze tables, preserving every source field as a string."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import quoted
from mostrador.operators.columns import (
    Schema,
    ensure_columns,
    add_audit_timestamp,
    union_by_name,
)
from mostrador.schemas import BRONZE_LINES_SCHEMA, BRONZE_PURCHASES_SCHEMA, LOADED_AT
from mostrador.session import run_in_parallel
from mostrador.sources.delimited import FILE_NAME, FILE_PATH, read_delimited
from mostrador.sources.folders import resolve_path
from mostrador.sources.json_arrays import read_json_arrays
from mostrador.sources.landing import Feed, Feeds
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import Table


def _read_feed(
    spark: SparkSession, landing_dir: str, feed: Feed, scratch: Scratch | None
) -> DataFrame:
    feed_dir = resolve_path(landing_dir, feed.folder)
    if feed.separator is None:
        return read_json_arrays(spark, feed_dir, feed.name_pattern, scratch)
    return read_delimited(spark, feed_dir, feed.separator, feed.name_pattern, scratch)


def _as_bronze(
    records: DataFrame, schema: Schema, run_time: datetime | None
) -> DataFrame:
    """Add the load timestamp and any missing schema columns, placing extra source columns last."""
    df = ensure_columns(add_audit_timestamp(records, LOADED_AT, run_time), schema).drop(
        FILE_PATH, FILE_NAME
    )
    extra_columns = [name for name in df.columns if name not in schema]
    return df.select(*schema, *map(quoted, extra_columns))


def tag_channel(purchases: DataFrame, channel: str) -> DataFrame:
    return purchases.withColumn("tipo_compra", F.lit(channel))


def with_source_file(records: DataFrame) -> DataFrame:
    return records.withColumn("nombre_archivo", F.col(FILE_NAME))


def bronze_purchases(
    spark: SparkSession,
    landing_dir: str,
    run_time: datetime | None = None,
    feeds: Feeds = Feeds(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read one batch of in-person and online purchases, tagged with their channel."""
    in_person, online = run_in_parallel(
        spark,
        lambda: tag_channel(
            _read_feed(spark, landing_dir, feeds.in_person, scratch),
            feeds.in_person.name,
        ),
        lambda: tag_channel(
            _read_feed(spark, landing_dir, feeds.online, scratch), feeds.online.name
        ),
    )
    return _as_bronze(
        union_by_name(in_person, online), BRONZE_PURCHASES_SCHEMA, run_time
    )


def bronze_lines(
    spark: SparkSession,
    landing_dir: str,
    run_time: datetime | None = None,
    feeds: Feeds = Feeds(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Read one batch of invoice lines for all stores, tagged with their source file name."""
    records = _read_feed(spark, landing_dir, feeds.lines, scratch)
    return _as_bronze(with_source_file(records), BRONZE_LINES_SCHEMA, run_time)


def column_fill(table: Table) -> DataFrame:
    """Profile completeness, returning one row per column with its total and non-null row counts."""
    df = table.read()
    non_null_counts = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(quoted(name)).alias("filled_count"),
            )
            for name in df.columns
        )
    )
    return (
        df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select(
            F.lit(table.short_name).alias("table_name"), "row_count", F.inline("filled")
        )
        .select("table_name", "column_name", "row_count", "filled_count")
    )
