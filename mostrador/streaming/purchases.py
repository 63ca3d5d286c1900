"""Streaming queries over the raw purchase feed, whose messages can be late, duplicated or out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador.functions.months import month_number
from mostrador.functions.retail import CANCELLED, SHIPPED, STATUSES
from mostrador.operators.columns import (
    drop_null_keys,
    add_audit_timestamp,
    union_by_name,
)
from mostrador.operators.dedup import latest_per_key
from mostrador.operators.joins import matching
from mostrador.operators.merge import replace_by_key
from mostrador.plans import silver
from mostrador.plans.request import WINDOW_MONTHS
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import (
    LOADED_AT,
    PURCHASE_TEXT_SCHEMA,
    PURCHASES_SCHEMA,
    UPDATED_AT,
)
from mostrador.session import run_in_parallel
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import MonthlyTable, PartitionedTable
from mostrador.streaming.batches import (
    BATCH_ID,
    BatchTable,
    create_batch_table,
    deduplicate_stream,
    with_staging,
    start_batches,
)

ACCEPTED = "accepted"
SHIPPING_HOURS = 168

# Ranges of 65,536 customer ids are assigned round-robin to a fixed number of partitions.
_ID_RANGE_BITS = 16
_ID_RANGES = 4096

_STATE_VALUE_COLUMNS = (
    "factura",
    "fecha_orden",
    "fecha_envio",
    "estado",
    "dias_envio",
    "grupo_dias_envio",
    "periodo",
)
PURCHASE_STATE_SCHEMA = {
    name: PURCHASES_SCHEMA[name] for name in ("venta_id", *_STATE_VALUE_COLUMNS)
} | {"message_count": "bigint"}
_MESSAGES_SCHEMA = PURCHASES_SCHEMA | {LOADED_AT: "timestamp_ntz"}
_ALERTS_SCHEMA = {
    "venta_id": "bigint",
    "first_seen_day": "date",
    "highest_status": "int",
}
_TRACKED_SALES_SCHEMA = {
    "venta_id": "bigint",
    "estado": "int",
    LOADED_AT: "timestamp_ntz",
    BATCH_ID: "bigint",
    "slot": "int",
}


def get_distinct_messages_table(warehouse: Warehouse) -> BatchTable:
    return create_batch_table(warehouse, "stream_mensajes", PURCHASES_SCHEMA)


def start_deduplication(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, parse and append messages. Duplicates can arrive at any time, so state never expires."""
    table = get_distinct_messages_table(warehouse)
    messages_df = silver.build_silver_purchases(
        deduplicate_stream(feed.select(*PURCHASE_TEXT_SCHEMA))
    )
    return start_batches(
        messages_df, warehouse, table.short_name, table.append, interval
    )


def get_purchase_state_table(warehouse: Warehouse) -> MonthlyTable:
    return warehouse.monthly_table(
        "stream_compras", PURCHASE_STATE_SCHEMA, lookup_key="venta_id"
    ).create()


def start_purchase_state(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each purchase from its highest-status message, so its status never regresses."""
    table = get_purchase_state_table(warehouse)
    messages_df = drop_null_keys(silver.parse_purchases(feed), ["venta_id"]).filter(
        F.col("estado").isin(*STATUSES)
    )
    state_df = latest_per_key(
        messages_df.select("venta_id", LOADED_AT, *_STATE_VALUE_COLUMNS),
        ["venta_id"],
        ["estado", LOADED_AT, "factura", "fecha_orden", "fecha_envio"],
        F.count("*").alias("message_count"),
    ).select(*PURCHASE_STATE_SCHEMA)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, ["venta_id"], replace_by_key)

    return start_batches(
        state_df,
        warehouse,
        table.short_name,
        with_staging(warehouse, upsert_batch),
        interval,
    )


def _get_streaming_customers_table(warehouse: Warehouse) -> PartitionedTable:
    schema = warehouse.customers.schema | {"id_range": "int"}
    return warehouse.partitioned_table("stream_clientes", schema, "id_range").create()


def read_live_customers(warehouse: Warehouse) -> DataFrame:
    """Return the batch customer dimension merged with the streamed customers, which take precedence."""
    dimension_df = warehouse.dim_customers()
    return replace_by_key(
        dimension_df,
        _get_streaming_customers_table(warehouse).read(dimension_df.columns),
        ["cliente_id"],
    )


def start_customer_upsert(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each customer's attributes from their latest order, regardless of when its message arrives.

    Streaming state holds the latest order seen per customer. The table is partitioned by id range, and
    each batch rewrites only the affected partitions. Read it with :func:`read_live_customers`.
    """
    table = _get_streaming_customers_table(warehouse)
    id_range = F.pmod(
        F.shiftright("cliente_id", _ID_RANGE_BITS), F.lit(_ID_RANGES)
    ).cast("int")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        updates_df = add_audit_timestamp(batch_df, UPDATED_AT).withColumn(
            "id_range", id_range
        )
        affected_partitions = [
            row.id_range for row in updates_df.select("id_range").distinct().collect()
        ]
        existing_df = table.read().filter(F.col("id_range").isin(affected_partitions))
        table.write_partitions(replace_by_key(existing_df, updates_df, ["cliente_id"]))

    customers_df = silver.build_silver_customers(silver.parse_purchases(feed))
    return start_batches(
        customers_df,
        warehouse,
        table.short_name,
        with_staging(warehouse, upsert_batch),
        interval,
    )


def get_routed_message_tables(warehouse: Warehouse) -> tuple[BatchTable, BatchTable]:
    """Return the tables of accepted messages (partitioned by month) and quarantined messages (with route)."""
    return (
        create_batch_table(warehouse, "stream_aceptadas", _MESSAGES_SCHEMA, "periodo"),
        create_batch_table(
            warehouse, "stream_desviadas", _MESSAGES_SCHEMA | {"route": "string"}
        ),
    )


def start_routing(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Accept messages within the load window as of their arrival time, and quarantine the rest."""
    accepted_table, quarantine_table = get_routed_message_tables(warehouse)
    age_months = month_number(LOADED_AT) - month_number("periodo")
    route = (
        F.when(F.isnull("periodo"), "undated")
        .when(age_months >= WINDOW_MONTHS, "late")
        .when(age_months < 0, "early")
        .otherwise(ACCEPTED)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("route") == ACCEPTED
        run_in_parallel(
            warehouse.spark,
            lambda: accepted_table.append(
                batch_df.filter(is_accepted).drop("route"), batch_id
            ),
            lambda: quarantine_table.append(batch_df.filter(~is_accepted), batch_id),
        )

    messages_df = silver.parse_purchases(feed).select(
        *_MESSAGES_SCHEMA, route.alias("route")
    )
    return start_batches(
        messages_df, warehouse, accepted_table.short_name, process_batch, interval
    )


def count_routed_messages(warehouse: Warehouse) -> DataFrame:
    """Count stored messages by arrival date, channel and route."""
    accepted_table, quarantine_table = get_routed_message_tables(warehouse)
    return (
        union_by_name(
            accepted_table.rows().withColumn("route", F.lit(ACCEPTED)),
            quarantine_table.rows(),
        )
        .groupBy(F.to_date(LOADED_AT).alias("arrival_day"), "tipo_compra", "route")
        .agg(
            F.count("*").alias("message_count"),
            F.min("periodo").alias("oldest_periodo"),
        )
    )


def get_unshipped_alerts_table(warehouse: Warehouse) -> BatchTable:
    return create_batch_table(warehouse, "stream_alertas", _ALERTS_SCHEMA)


def start_unshipped_alerts(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Emit one alert for each purchase still open a week after its first message.

    The feed must be ordered by arrival time, as its latest timestamp acts as the watermark. Streaming
    state tracks only which purchases have been seen. Pending purchases are stored in a small table,
    one row per status reached, and are evicted once the watermark passes their deadline.
    """
    alerts_table = get_unshipped_alerts_table(warehouse)
    # Batches alternate between two partitions, so a retried batch can still read the previous batch's rows.
    pending_table = warehouse.partitioned_table(
        "stream_vigiladas", _TRACKED_SALES_SCHEMA, "slot"
    ).create()
    messages_df = silver.parse_purchases(feed).select("venta_id", "estado", LOADED_AT)
    new_ids_df = deduplicate_stream(
        drop_null_keys(messages_df, ["venta_id"]).select("venta_id")
    )
    events_df = union_by_name(messages_df, new_ids_df.withColumn("is_new", F.lit(True)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = (
            pending_table.read()
            .filter(F.col(BATCH_ID) == batch_id - 1)
            .select(*messages_df.columns)
        )
        batch_messages_df = batch_df.filter(F.isnull("is_new"))
        # Pre-aggregate to one row per sale and status so that a hot sale id does not skew the join.
        batch_statuses_df = batch_messages_df.groupBy("venta_id", "estado").agg(
            F.min(LOADED_AT).alias(LOADED_AT)
        )
        tracked_ids_df = (
            batch_df.filter("is_new")
            .select("venta_id")
            .union(previous_df.select("venta_id"))
        )
        first_seen = F.min(LOADED_AT).over(Window.partitionBy("venta_id"))
        deadline = F.col("first_seen") + F.expr(f"INTERVAL {SHIPPING_HOURS} HOURS")
        watermark = batch_messages_df.select(F.max(LOADED_AT)).scalar()
        with Scratch(warehouse.spark) as scratch:
            statuses_df = scratch.keep(
                matching(batch_statuses_df, tracked_ids_df, ["venta_id"])
                .unionByName(previous_df)
                .groupBy("venta_id", "estado")
                .agg(F.min(LOADED_AT).alias(LOADED_AT))
                .withColumn("first_seen", first_seen)
                .withColumn("is_due", F.coalesce(deadline < watermark, F.lit(False)))
            )
            overdue_df = (
                statuses_df.filter(F.col("is_due") & (F.col(LOADED_AT) <= deadline))
                .groupBy("venta_id", F.to_date("first_seen").alias("first_seen_day"))
                .agg(
                    F.max("estado").alias("highest_status"),
                    F.count_if(F.col("estado").isin(CANCELLED, SHIPPED)).alias(
                        "closings"
                    ),
                )
                .filter(F.col("closings") == 0)
            )
            pending_df = statuses_df.filter(~F.col("is_due")).withColumns(
                {BATCH_ID: F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)}
            )
            run_in_parallel(
                warehouse.spark,
                lambda: alerts_table.append(
                    overdue_df.select(*_ALERTS_SCHEMA), batch_id
                ),
                lambda: pending_table.write_partitions(
                    pending_df.select(*_TRACKED_SALES_SCHEMA)
                ),
            )

    return start_batches(
        events_df,
        warehouse,
        alerts_table.short_name,
        with_staging(warehouse, process_batch),
        interval,
    )
