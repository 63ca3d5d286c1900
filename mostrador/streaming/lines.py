"""Streaming queries that load invoice line files and raw invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador import schemas
from mostrador.functions import quoted
from mostrador.functions.money import exact_sum, money_sum
from mostrador.operators.columns import (
    drop_null_keys,
    ensure_columns,
    add_audit_timestamp,
    union_by_name,
)
from mostrador.operators.joins import anti_join, adaptive_skew_join
from mostrador.operators.keys import assign_surrogate_keys
from mostrador.operators.lookup import prefilter_by_keys
from mostrador.plans import bronze, gold, silver
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import LOADED_AT, UPDATED_AT
from mostrador.session import run_in_parallel, create_file_listing_session
from mostrador.sources.delimited import FILE_NAME, FILE_PATH, read_delimited
from mostrador.sources.hidden import decode_original_path, escape_glob
from mostrador.sources.landing import STORE_LINES_FEED
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import Table
from mostrador.streaming.arrivals import FileArrivalTracker
from mostrador.streaming.batches import (
    BatchTable,
    create_batch_table,
    deduplicate_stream,
    with_staging,
    start_batches,
)

FILES_PER_BATCH = 10_000

_LANDED_LINES_SCHEMA = schemas.BRONZE_LINES_SCHEMA | {
    "other_fields": "map<string,string>",
    "path": "string",
}
_LINE_SIDE_SCHEMA = {"factura": "string"} | {
    name: dtype
    for name, dtype in schemas.FACT_WITH_PRODUCT_NAME_SCHEMA.items()
    if name not in schemas.FACT_PURCHASE_SCHEMA
}
_MONTHLY_CHANGES_SCHEMA = {
    "periodo": "date",
    "new_invoices": "bigint",
    "sales": "double",
}


def _parse_lines_with_product(raw_lines: DataFrame) -> DataFrame:
    return drop_null_keys(silver.parse_lines(raw_lines), ["producto"])


def get_landed_lines_table(warehouse: Warehouse) -> BatchTable:
    return create_batch_table(warehouse, "stream_bronze_detalles", _LANDED_LINES_SCHEMA)


def start_file_ingest(
    landing: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each ``<delivery>/detalles/*.csv`` file under ``landing`` exactly once.

    The stream contains only the paths of new files, regardless of name or date, in bounded batches.
    The batch reader then parses each file using its own header. Unexpected columns go to ``other_fields``.
    """
    spark = warehouse.spark
    table = get_landed_lines_table(warehouse)
    tracker = FileArrivalTracker(landing, STORE_LINES_FEED, warehouse, FILES_PER_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if paths := [escape_glob(path) for path in tracker.take(batch_df, batch_id)]:
            with Scratch(spark) as scratch:
                raw_df = read_delimited(
                    create_file_listing_session(spark),
                    paths,
                    STORE_LINES_FEED.separator,
                    scratch=scratch,
                )
                relative_path = F.substring_index(
                    decode_original_path(FILE_PATH), "/", -3
                )
                bronze_df = raw_df.withColumns(
                    {
                        "other_fields": _build_other_fields_map(raw_df),
                        "path": relative_path,
                    }
                )
                bronze_df = ensure_columns(
                    add_audit_timestamp(bronze.with_source_file(bronze_df), LOADED_AT),
                    _LANDED_LINES_SCHEMA,
                )
                table.append(bronze_df.select(*_LANDED_LINES_SCHEMA), batch_id)

    tracker.sweep()
    query = start_batches(
        tracker.stream(),
        warehouse,
        table.short_name,
        with_staging(warehouse, process_batch),
        interval,
    )
    if interval:
        tracker.keep_sweeping(query)
    return query


def _build_other_fields_map(df: DataFrame) -> Column:
    extra_columns = [
        name
        for name in df.columns
        if name not in (*schemas.LINE_FIELDS, FILE_PATH, FILE_NAME)
    ]
    field_map = F.create_map(
        *(expr for name in extra_columns for expr in (F.lit(name), quoted(name)))
    )
    return F.map_filter(
        field_map.cast("map<string,string>"), lambda _, value: value.isNotNull()
    )


def get_keyed_lines_table(warehouse: Warehouse) -> BatchTable:
    return create_batch_table(warehouse, "stream_detalles", schemas.LINES_SCHEMA)


def start_product_keys(
    raw_lines: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert new products into the dimension with surrogate keys, then append the lines with their keys.

    A retried batch finds its products already in the dimension, so assigned keys never change.
    """
    products_table = warehouse.products.create()
    lines_table = get_keyed_lines_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            existing_df = products_table.read()
            new_df = scratch.keep(
                anti_join(silver.product_catalog(batch_df), existing_df, ["producto"])
            )
            products_table.append(
                add_audit_timestamp(
                    assign_surrogate_keys(
                        new_df, "producto", "producto_id", existing_df
                    ),
                    UPDATED_AT,
                )
            )
        lines_table.append(
            silver.build_silver_lines(batch_df, products_table.read()), batch_id
        )

    return start_batches(
        _parse_lines_with_product(raw_lines),
        warehouse,
        lines_table.short_name,
        with_staging(warehouse, process_batch),
        interval,
    )


def get_streaming_fact_table(warehouse: Warehouse) -> BatchTable:
    return create_batch_table(
        warehouse,
        "stream_fact_compras",
        schemas.FACT_WITH_PRODUCT_NAME_SCHEMA,
        "periodo",
    )


def start_fact_join(
    raw_purchases: DataFrame,
    raw_lines: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a fact row as soon as both its purchase and its line have arrived, in either order.

    A matching row can arrive arbitrarily late, so both sides must be retained indefinitely. They are
    stored in tables because a native stream-stream join would hold all data in the state store and
    send all lines of a skewed invoice key to one task. Each joined row is written by the batch that
    completes the match, which scans only the parts of each table that may contain its invoice keys.
    """
    fact_table = get_streaming_fact_table(warehouse)
    purchases_table = create_batch_table(
        warehouse,
        "stream_lado_compras",
        schemas.FACT_PURCHASE_SCHEMA,
        lookup_key="factura",
    )
    lines_table = create_batch_table(
        warehouse, "stream_lado_detalles", _LINE_SIDE_SCHEMA, lookup_key="factura"
    )
    events_df = union_by_name(
        silver.parse_purchases(raw_purchases).select(*schemas.FACT_PURCHASE_SCHEMA),
        _parse_lines_with_product(raw_lines).select(*_LINE_SIDE_SCHEMA),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_line = F.isnotnull("producto")
        run_in_parallel(
            warehouse.spark,
            lambda: purchases_table.append(
                batch_df.filter(~is_line).select(*schemas.FACT_PURCHASE_SCHEMA),
                batch_id,
            ),
            lambda: lines_table.append(
                batch_df.filter(is_line).select(*_LINE_SIDE_SCHEMA), batch_id
            ),
        )
        new_purchases_df = purchases_table.batch(batch_id)
        new_lines_df = lines_table.batch(batch_id)
        candidate_lines_df, candidate_purchases_df = run_in_parallel(
            warehouse.spark,
            lambda: prefilter_by_keys(
                lines_table.rows(before=batch_id + 1), new_purchases_df, "factura"
            ),
            lambda: prefilter_by_keys(
                purchases_table.rows(before=batch_id), new_lines_df, "factura"
            ),
        )
        joined_df = union_by_name(
            gold.gold_fact(
                new_purchases_df,
                candidate_lines_df,
                schemas.FACT_WITH_PRODUCT_NAME_SCHEMA,
            ),
            gold.gold_fact(
                candidate_purchases_df,
                new_lines_df,
                schemas.FACT_WITH_PRODUCT_NAME_SCHEMA,
            ),
        )
        fact_table.append(joined_df, batch_id)

    valid_events_df = drop_null_keys(events_df, ["factura"])
    return start_batches(
        valid_events_df, warehouse, fact_table.short_name, process_batch, interval
    )


def get_streaming_monthly_report_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "stream_monthly_sales", schemas.MONTHLY_REPORT_SCHEMA
    ).create()


def start_monthly_sales(
    raw_lines: DataFrame,
    purchases: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the monthly report by joining streaming lines to a static table of parsed ``purchases``.

    Stateful deduplication ensures that each invoice is counted once. Every batch appends its unrounded
    monthly deltas to a small table, which is aggregated to produce the report. If ``purchases`` is
    stored sorted by invoice, a small batch scans only a small part of it.
    """
    report_table = get_streaming_monthly_report_table(warehouse)
    changes_table = create_batch_table(
        warehouse, "stream_monthly_changes", _MONTHLY_CHANGES_SCHEMA
    )
    lines_df = drop_null_keys(_parse_lines_with_product(raw_lines), ["factura"]).select(
        "factura", "subtotal"
    )
    events_df = union_by_name(
        lines_df,
        deduplicate_stream(lines_df.select("factura")).withColumn(
            "is_new", F.lit(True)
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        invoice_totals_df = batch_df.groupBy("factura").agg(
            F.max("is_new").alias("is_new"), F.sum("subtotal").alias("sales")
        )
        invoice_months_df = prefilter_by_keys(
            purchases.select("factura", "periodo"), batch_df, "factura"
        )
        changes_df = (
            adaptive_skew_join(invoice_months_df, invoice_totals_df, ["factura"])
            .groupBy("periodo")
            .agg(
                F.count_distinct(F.when(F.col("is_new"), F.col("factura"))).alias(
                    "new_invoices"
                ),
                exact_sum("sales").alias("sales"),
            )
        )
        changes_table.append(changes_df, batch_id)
        report_table.overwrite(
            changes_table.rows()
            .groupBy("periodo")
            .agg(
                F.sum("new_invoices").alias("total_invoices"),
                money_sum("sales").alias("total_sales"),
            )
        )

    return start_batches(
        events_df,
        warehouse,
        report_table.short_name,
        with_staging(warehouse, process_batch),
        interval,
    )
