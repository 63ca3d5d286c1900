"""Streaming jobs that replay a data folder's tables into a temporary warehouse."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador import schemas
from mostrador.operators.columns import project_to_schema
from mostrador.operators.joins import adaptive_skew_join
from mostrador.plans import silver
from mostrador.plans.warehouse import Warehouse
from mostrador.sources.extracts import DataFolder
from mostrador.sources.folders import SharedPath
from mostrador.sources.landing import unpack_files
from mostrador.sources.scratch import materialize, new_scratch_path
from mostrador.streaming import lines, purchases, traffic
from mostrador.streaming.replay import (
    ReplaySource,
    assign_waves_by_arrival,
    replay,
    assign_waves_by_hash,
)

QueryStarter = Callable[[DataFrame, Warehouse], StreamingQuery]


def _replay_into(
    warehouse: Warehouse, rows: DataFrame, wave_col: Column, start: QueryStarter
) -> Warehouse:
    source = ReplaySource(rows, wave_col)
    replay([source.release], lambda: start(source.stream(), warehouse))
    return warehouse


def _replay_feed(spark: SparkSession, data_dir: str, start: QueryStarter) -> Warehouse:
    feed_df = DataFolder(spark, data_dir).feed()
    return _replay_into(
        Warehouse.temporary(spark), feed_df, assign_waves_by_arrival(feed_df), start
    )


def stream_purchases_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and append the parsed messages to a table.

    Producers retry, sometimes days later. Duplicates are matched on all raw text columns, ignoring
    arrival time, so every status update of a purchase is retained. Returns the stored rows.
    """
    return purchases.get_distinct_messages_table(
        _replay_feed(spark, data_dir, purchases.start_deduplication)
    ).rows()


def stream_purchase_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current state of each purchase from the feed's status messages.

    Messages arrive out of order, so the highest status takes precedence over the latest arrival.
    Returns the stored table, including the message count for each purchase.
    """
    warehouse = _replay_feed(spark, data_dir, purchases.start_purchase_state)
    return purchases.get_purchase_state_table(warehouse).read(
        list(purchases.PURCHASE_STATE_SCHEMA)
    )


def stream_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the feed to keep the customer dimension up to date.

    This makes new customers available between batch loads. Attributes come from each customer's latest
    order, so a late message for an older order has no effect. Returns the stored customers.
    """
    return purchases.read_live_customers(
        _replay_feed(spark, data_dir, purchases.start_customer_upsert)
    )


def stream_late_purchase_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route purchases by whether they fall in the load window, and return daily counts per route.

    A batch load silently drops purchases outside its window. This job writes them to a quarantine table
    as ``late``, ``early`` or ``undated``, which can be used to plan a backfill.
    """
    return purchases.count_routed_messages(
        _replay_feed(spark, data_dir, purchases.start_routing)
    )


def stream_unshipped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on purchases that are neither shipped nor cancelled a week after they were first seen.

    A stalled order produces no messages, so the alert fires when the feed's timestamps pass its deadline.
    Each alert is emitted once and never retracted. Returns the stored alerts.
    """
    return purchases.get_unshipped_alerts_table(
        _replay_feed(spark, data_dir, purchases.start_unshipped_alerts)
    ).rows()


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count feed messages per hour and channel.

    A missing hour, or one with many malformed messages, indicates a channel outage or a format change.
    Late messages are counted in the hour of their timestamp. Returns the stored counts.
    """
    warehouse = _replay_feed(spark, data_dir, traffic.start_hourly_traffic)
    return traffic.get_hourly_traffic_table(warehouse).read(
        list(traffic.HOURLY_TRAFFIC_SCHEMA)
    )


def stream_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivery's invoice line files exactly once as they land.

    Lines can then be queried without waiting for the slowest store. The table is append-only, so a line
    included in two deliveries appears twice. Returns the stored rows with their delivery.
    """
    archive_df = DataFolder(spark, data_dir).landing_archive()
    warehouse = Warehouse.temporary(spark)
    landing_dir = new_scratch_path(spark, "landing")
    SharedPath(spark, landing_dir).make_folder()
    replay(
        [
            lambda wave: unpack_files(
                archive_df.filter(assign_waves_by_hash("path") == wave), landing_dir
            )
        ],
        lambda: lines.start_file_ingest(landing_dir, warehouse),
    )
    ingested_df = adaptive_skew_join(
        lines.get_landed_lines_table(warehouse).rows(),
        archive_df.select("path", "delivery"),
        ["path"],
    )
    return ingested_df.select("delivery", *schemas.LINE_TEXT_SCHEMA)


def stream_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys to products in the line stream; ``prior_id`` is null for new products.

    New products are written before their lines to preserve referential integrity. Returns one row per
    product seen, with its stored line count.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    existing_products_df = folder.product_dimension()
    warehouse.products.overwrite(
        project_to_schema(existing_products_df, warehouse.products.schema)
    )
    _replay_into(
        warehouse,
        folder.current().lines,
        assign_waves_by_hash("detalle_id"),
        lines.start_product_keys,
    )
    lines_by_product = (
        lines.get_keyed_lines_table(warehouse).rows().groupBy("producto", "producto_id")
    )
    prior_ids_df = silver.build_product_id_lookup(
        existing_products_df
    ).withColumnRenamed("producto_id", "prior_id")
    return adaptive_skew_join(
        lines_by_product.agg(F.count("*").alias("line_count")),
        prior_ids_df,
        ["producto"],
        "left",
    ).select("producto", "producto_id", "prior_id", "line_count")


def stream_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by joining independently ordered streams of purchases and lines.

    Tills and stores send independently, so either side of the join can arrive arbitrarily late.
    Returns the stored rows, which match the result of a full load.
    """
    extract = DataFolder(spark, data_dir).current()
    warehouse = Warehouse.temporary(spark)
    purchase_source = ReplaySource(extract.purchases, assign_waves_by_hash("venta_id"))
    line_source = ReplaySource(extract.lines, assign_waves_by_hash("detalle_id"))
    replay(
        [purchase_source.release, line_source.release],
        lambda: lines.start_fact_join(
            purchase_source.stream(), line_source.stream(), warehouse
        ),
    )
    return lines.get_streaming_fact_table(warehouse).rows()


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly sales report from the line stream.

    Months stay open to late data, and an invoice whose lines span several batches is counted once.
    Returns the stored report, whose final state matches ``monthly_sales_report``.
    """
    extract = DataFolder(spark, data_dir).current()
    static_purchases_df = materialize(
        silver.parse_purchases(extract.purchases)
        .select("factura", "periodo")
        .orderBy("factura")
    )
    warehouse = _replay_into(
        Warehouse.temporary(spark),
        extract.lines,
        assign_waves_by_hash("detalle_id"),
        lambda stream_df, warehouse: lines.start_monthly_sales(
            stream_df, static_purchases_df, warehouse
        ),
    )
    return lines.get_streaming_monthly_report_table(warehouse).read()
