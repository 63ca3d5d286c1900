"""Monitor purchase feed traffic so that a channel outage is visible within an hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mostrador.functions.months import month_start
from mostrador.functions.retail import PLACED, SHIPPED
from mostrador.operators.joins import null_safe_join
from mostrador.plans import silver
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import LOADED_AT
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import MonthlyTable, collect_distinct_months
from mostrador.streaming.batches import BATCH_ID, start_batches

_HOUR_KEY_SCHEMA = {
    "arrival_day": "date",
    "arrival_hour": "int",
    "tipo_compra": "string",
}
_COUNT_COLUMNS = ("message_count", "placed_count", "shipped_count", "unreadable_count")
HOURLY_TRAFFIC_SCHEMA = _HOUR_KEY_SCHEMA | dict.fromkeys(_COUNT_COLUMNS, "bigint")


def get_hourly_traffic_table(warehouse: Warehouse) -> MonthlyTable:
    """Return the hourly counts table, which records the last batch to update each row."""
    return warehouse.monthly_table(
        "stream_trafico",
        HOURLY_TRAFFIC_SCHEMA | {BATCH_ID: "bigint", "periodo": "date"},
    ).create()


def count_per_hour(messages_df: DataFrame) -> DataFrame:
    """Count messages by arrival hour and channel. Those missing a sale id or status count as unreadable."""
    return (
        silver.parse_purchases(messages_df)
        .groupBy(
            F.to_date(LOADED_AT).alias("arrival_day"),
            F.hour(LOADED_AT).alias("arrival_hour"),
            "tipo_compra",
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.col("estado") == PLACED).alias("placed_count"),
            F.count_if(F.col("estado") == SHIPPED).alias("shipped_count"),
            F.count_if(F.isnull("venta_id") | F.isnull("estado")).alias(
                "unreadable_count"
            ),
        )
    )


def start_hourly_traffic(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally maintain a table of :func:`count_per_hour` results, including the current hour.

    Each batch adds its counts to the stored totals, so the query is stateless and late messages are
    always counted. Retries are idempotent: a batch skips the rows it has already updated.
    """
    table = get_hourly_traffic_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            BATCH_ID: F.lit(batch_id).cast("bigint"),
            "periodo": month_start("arrival_day"),
        }
        with Scratch(warehouse.spark) as scratch:
            counts_df = scratch.keep(
                count_per_hour(batch_df).withColumns(metadata_columns)
            )
            existing_df = table.read_months(collect_distinct_months(counts_df))
            unapplied_df = null_safe_join(
                counts_df,
                existing_df.filter(F.col(BATCH_ID) == batch_id),
                list(_HOUR_KEY_SCHEMA),
                "left_anti",
            )
            table.write_partitions(
                existing_df.unionByName(unapplied_df)
                .groupBy(*_HOUR_KEY_SCHEMA, "periodo")
                .agg(
                    *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                    F.max(BATCH_ID).alias(BATCH_ID)
                )
            )

    return start_batches(feed, warehouse, table.short_name, process_batch, interval)
