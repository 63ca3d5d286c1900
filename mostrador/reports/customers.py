"""Reports on customer behaviour over time. Purchases are heavily skewed towards the walk-in customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.money import exact_sum, money_sum
from mostrador.functions.months import date_literal, month_number, month_start
from mostrador.functions.text import has_text, normalize_code
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.dedup import latest_per_key
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import value_positions, with_previous_row
from mostrador.plans.gold import customer_count, join_purchase_lines, total_sales
from mostrador.sources.scratch import materialize
from mostrador.star import ExtractStar, StarSchema

_TOP_SCORE = 5


def compute_rfm_metrics(star: StarSchema, as_of: date) -> DataFrame:
    """Compute each customer's days since last order, invoice count and total spend up to ``as_of``."""
    cutoff_date = date_literal(as_of)
    return (
        star.sales("cliente_id", "fecha_orden")
        .filter(F.isnotnull("cliente_id") & (F.col("fecha_orden") <= cutoff_date))
        .groupBy("cliente_id")
        .agg(
            F.datediff(cutoff_date, F.max("fecha_orden")).alias("recency_days"),
            F.count_distinct("factura").alias("frequency"),
            F.coalesce(money_sum("subtotal"), F.lit(0.0)).alias("monetary"),
        )
    )


def rfm_scores(star: StarSchema, as_of: date) -> DataFrame:
    """Assign RFM quintile scores from 1 to 5, based on the share of customers with a strictly worse value.

    Each metric is compared with its four exact quintile thresholds, which avoids ranking
    individual customers.
    """
    customers = materialize(compute_rfm_metrics(star, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    metric_columns = [
        metric.cast("double").alias(name) for name, metric in metrics.items()
    ]
    metric_values = customers.unpivot([], metric_columns, "score", "merit")
    scaled_rank = F.col("rows_before") * _TOP_SCORE
    quintiles = (
        value_positions(metric_values, ["score"], "merit")
        .groupBy("score")
        .agg(
            *(
                F.min(F.when(scaled_rank >= F.col("group_rows") * k, F.col("merit")))
                for k in range(1, _TOP_SCORE)
            )
        )
    )
    thresholds = {
        row[0]: [bound for bound in row[1:] if bound is not None]
        for row in quintiles.collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] >= bound).cast("int")
                for bound in thresholds.get(name, [])
            ),
            F.lit(1),
        )

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    customer_months = (
        drop_null_keys(star.purchases, ["cliente_id", "periodo"])
        .groupBy("cliente_id")
        .agg(F.collect_set("periodo").alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("periodo"),
        )
    )
    months_since = month_number("periodo") - month_number("cohort_month")
    return (
        customer_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def lifecycle(star: StarSchema, as_of: date) -> DataFrame:
    """Break down the month-over-month change in active customers by lifecycle state, up to ``as_of``.

    Active customers are new, retained from the previous month, or reactivated after a gap. Lapsed customers
    were active in the previous month but not the current one. Window partitions hold one row per month.
    """
    cutoff_date = date_literal(as_of)
    month = month_number("periodo")
    window = Window.partitionBy("cliente_id").orderBy("periodo")
    prev_gap = month - F.lag(month).over(window)
    next_gap = F.lead(month).over(window) - month
    monthly_activity = (
        star.purchases.filter(
            F.isnotnull("cliente_id") & (F.col("fecha_orden") <= cutoff_date)
        )
        .select("cliente_id", "periodo")
        .distinct()
        .select(
            "periodo",
            F.when(prev_gap.isNull(), "new")
            .when(prev_gap == 1, "retained")
            .otherwise("reactivated")
            .alias("state"),
            F.when(~next_gap.eqNullSafe(1), F.add_months("periodo", 1)).alias(
                "lapses_in"
            ),
        )
    )
    lapse_event = F.struct(
        F.col("lapses_in").alias("periodo"), F.lit("lapsed").alias("state")
    )
    return (
        monthly_activity.select(
            F.inline(F.array(F.struct("periodo", "state"), lapse_event))
        )
        .filter(F.col("periodo") <= cutoff_date)
        .groupBy("periodo")
        .agg(
            F.count_if(F.col("state") != "lapsed").alias("active_customers"),
            *(
                F.count_if(F.col("state") == state).alias(f"{state}_customers")
                for state in ("new", "retained", "reactivated", "lapsed")
            ),
        )
    )


def channel_moves(star: StarSchema) -> DataFrame:
    """Count channel transitions between each customer's consecutive purchases, with the mean gap in days."""
    purchases = (
        drop_null_keys(star.purchases, ["cliente_id", "fecha_orden"])
        .select("cliente_id", "fecha_orden", "venta_id", "tipo_compra")
        .distinct()
        .withColumn("is_unnumbered", F.isnull("venta_id"))
    )
    sort_columns = ["fecha_orden", "is_unnumbered", "venta_id", "tipo_compra"]
    return (
        with_previous_row(purchases, ["cliente_id"], sort_columns)
        .filter(F.isnotnull("previous"))
        .groupBy(
            month_start("fecha_orden").alias("periodo"),
            F.col("previous.tipo_compra").alias("from_channel"),
            F.col("tipo_compra").alias("to_channel"),
        )
        .agg(
            F.count("*").alias("move_count"),
            customer_count(),
            F.avg(F.datediff("fecha_orden", "previous.fecha_orden")).alias(
                "average_gap_days"
            ),
        )
    )


def build_customer_type_history(star: ExtractStar) -> DataFrame:
    """Build an SCD Type 2 history of customer types, which the Type 1 dimension does not retain.

    Purchases are first deduplicated to one per customer and day, which bounds the window partition size.
    """
    dedup_keys = ["cliente_id", "fecha_orden"]
    customer_types = (
        drop_null_keys(star.typed_purchases, dedup_keys)
        .filter(has_text("tipo_cliente"))
        .select(
            *dedup_keys,
            "venta_id",
            normalize_code("tipo_cliente").alias("tipo_cliente"),
        )
    )
    window = Window.partitionBy("cliente_id").orderBy("fecha_orden")
    return (
        latest_per_key(customer_types, dedup_keys, ["venta_id", "tipo_cliente"])
        .withColumn(
            "is_change",
            ~F.lag("tipo_cliente").over(window).eqNullSafe(F.col("tipo_cliente")),
        )
        .filter("is_change")
        .select(
            "cliente_id",
            F.row_number().over(window).alias("version_number"),
            "tipo_cliente",
            F.col("fecha_orden").alias("valid_from"),
            F.lead("fecha_orden").over(window).alias("valid_to"),
        )
    )


def compute_customer_type_restatement(star: ExtractStar) -> DataFrame:
    """Aggregate yearly sales by customer type at purchase time and current type in the dimension."""
    purchases = drop_null_keys(star.typed_purchases, ["cliente_id"]).select(
        "factura",
        "cliente_id",
        F.year("fecha_orden").alias("order_year"),
        normalize_code("tipo_cliente").alias("type_at_purchase"),
    )
    invoices = star.lines.groupBy("factura").agg(
        exact_sum("subtotal").alias("subtotal")
    )
    return (
        adaptive_skew_join(
            join_purchase_lines(purchases, invoices), star.customers, ["cliente_id"]
        )
        .groupBy(
            "order_year",
            "type_at_purchase",
            F.col("tipo_cliente").alias("current_type"),
        )
        .agg(customer_count(), total_sales())
        .withColumn("is_restated", ~F.equal_null("type_at_purchase", "current_type"))
    )
