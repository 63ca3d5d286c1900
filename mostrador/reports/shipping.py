"""Fulfilment reports: shipping times, delivery times, order statuses and backlog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.months import month_start
from mostrador.functions.retail import (
    CANCELLED,
    PACKED,
    PAID,
    PLACED,
    SHIPPED,
    STATUSES,
)
from mostrador.operators.columns import drop_null_keys
from mostrador.schemas import LOADED_AT
from mostrador.star import StarSchema

# Maps each fulfilment step to its (start status, end status).
STATUS_TRANSITIONS = {
    "payment": (PLACED, PAID),
    "packing": (PAID, PACKED),
    "shipping": (PACKED, SHIPPED),
    "cancellation": (PLACED, CANCELLED),
}


def band_shares(star: StarSchema) -> DataFrame:
    """Compute each shipping band's share of shipped purchases per month and department."""
    total_purchases = F.sum("purchase_count").over(
        Window.partitionBy("periodo", "departamento")
    )
    group_keys = ["periodo", "departamento", "grupo_dias_envio"]
    return (
        drop_null_keys(star.purchases, ["dias_envio"])
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("purchase_count"),
            F.avg("dias_envio").alias("average_days"),
        )
        .select(
            *group_keys,
            "purchase_count",
            (F.col("purchase_count") / total_purchases).alias("band_share"),
            "average_days",
        )
    )


def delivery_percentiles(
    star: StarSchema, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of the days from order to delivery, using a cumulative histogram."""
    group_keys = ["departamento", "tipo_compra"]
    window = Window.partitionBy(*group_keys)
    histogram = (
        star.purchases.groupBy(
            *group_keys, F.datediff("fecha_entrega", "fecha_orden").alias("days")
        )
        .count()
        .filter(F.col("days") >= 0)
        .withColumns(
            {
                "within": F.sum("count").over(window.orderBy("days")),
                "total": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("purchase_count"),
        *(
            F.min(
                F.when(F.col("within") * 100 >= F.col("total") * percent, F.col("days"))
            ).alias(f"p{percent}_days")
            for percent in percents
        ),
        F.max("days").alias("max_days"),
    )


def status_by_month(star: StarSchema) -> DataFrame:
    """Count purchases per month and channel, with one column per status."""
    status = F.col("estado")
    return (
        star.purchases.groupBy("periodo", "tipo_compra")
        .agg(
            *(F.count_if(status == code).alias(f"status_{code}") for code in STATUSES),
            (F.count("*") - F.count_if(status.isin(*STATUSES))).alias("status_other"),
            F.count("*").alias("purchase_count"),
        )
        .withColumn(
            "shipped_share", F.col(f"status_{SHIPPED}") / F.col("purchase_count")
        )
    )


def daily_backlog(star: StarSchema) -> DataFrame:
    """Count purchases awaiting shipment per department, for each day that one enters or exits the backlog."""
    purchases = star.purchases.filter(
        F.isnotnull("fecha_orden") & ~F.col("estado").eqNullSafe(CANCELLED)
    )
    exit_date = F.when(
        F.isnotnull("fecha_envio"), F.greatest("fecha_envio", "fecha_orden")
    )
    events = purchases.select(
        "departamento",
        F.posexplode(F.array("fecha_orden", exit_date)).alias("is_exit", "backlog_day"),
    )
    cumulative_window = Window.partitionBy("departamento").orderBy("backlog_day")
    return (
        drop_null_keys(events, ["backlog_day"])
        .groupBy("departamento", "backlog_day")
        .agg(
            F.sum(1 - F.col("is_exit")).alias("entered_count"),
            F.sum("is_exit").alias("left_count"),
        )
        .withColumn(
            "backlog",
            F.sum(F.col("entered_count") - F.col("left_count")).over(cumulative_window),
        )
    )


def compute_transition_durations(typed_messages: DataFrame) -> DataFrame:
    """Compute the duration in hours of each of the ``STATUS_TRANSITIONS``, per channel and start month.

    Each status uses the timestamp of its earliest message. Out-of-order transitions, whose end was
    reported before their start, are counted in ``overtaken_count`` and excluded from the durations.
    """
    status_timestamps = (
        drop_null_keys(typed_messages, ["venta_id"])
        .groupBy("venta_id", "tipo_compra")
        .pivot("estado", list(STATUSES))
        .agg(F.min(LOADED_AT))
    )
    spans = [
        F.struct(F.col(str(start)).alias("start"), F.col(str(end)).alias("end")).alias(
            step
        )
        for step, (start, end) in STATUS_TRANSITIONS.items()
    ]
    seconds = (F.col("span.end") - F.col("span.start")).cast("bigint")
    valid_seconds = F.when(seconds >= 0, seconds)
    return (
        status_timestamps.unpivot("tipo_compra", spans, "step", "span")
        .filter(seconds.isNotNull())
        .groupBy(month_start("span.start").alias("start_month"), "tipo_compra", "step")
        .agg(
            F.count("*").alias("purchase_count"),
            F.count_if(seconds < 0).alias("overtaken_count"),
            (F.avg(valid_seconds) / 3600).alias("average_hours"),
            (F.max(valid_seconds) / 3600).alias("max_hours"),
        )
    )
