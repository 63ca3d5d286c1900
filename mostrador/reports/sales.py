"""Sales by month, channel, store, region, category and seller."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.money import exact_sum, money_sum, whole_cents
from mostrador.functions.months import month_number
from mostrador.functions.retail import UNKNOWN_SELLER
from mostrador.operators.columns import drop_null_keys, union_by_name
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import rank_descending
from mostrador.plans import gold
from mostrador.plans.gold import (
    customer_count,
    total_invoices,
    total_sales,
    total_units,
)
from mostrador.sources.scratch import materialize
from mostrador.star import ExtractStar, StarSchema


def get_priced_sales(star: StarSchema, date_column: str, *attributes: str) -> DataFrame:
    """Return sales where both the subtotal and ``date_column`` are non-null."""
    return drop_null_keys(
        star.sales(date_column, *attributes, lines_where=F.isnotnull("subtotal")),
        [date_column],
    )


def monthly_sales(star: StarSchema) -> DataFrame:
    return gold.monthly_sales(star.sales("periodo"))


def aggregate_store_sales(star: ExtractStar) -> DataFrame:
    sales = star.sales("tienda", "periodo")
    return sales.groupBy("tienda", "periodo").agg(
        total_invoices(), total_units(), total_sales()
    )


def channel_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales by channel and month, with the average ticket and share of monthly sales."""
    month_sales = (
        F.sum(whole_cents("total_sales")).over(Window.partitionBy("periodo")) / 100
    )
    return (
        star.sales("periodo", "tipo_compra", "cliente_id")
        .groupBy("periodo", "tipo_compra")
        .agg(total_invoices(), customer_count(), total_sales())
        .withColumns(
            {
                "average_ticket": F.try_divide("total_sales", "total_invoices"),
                "month_share": F.try_divide("total_sales", month_sales),
            }
        )
    )


def category_rollup(star: StarSchema) -> DataFrame:
    """Roll up sales by year, category and subcategory. ``depth`` distinguishes subtotals from null keys."""
    levels = ["order_year", "categoria", "subcategoria"]
    depth = len(levels) - F.bit_count(F.grouping_id())
    return (
        star.sales("periodo", "categoria", "subcategoria")
        .withColumn("order_year", F.year("periodo"))
        .rollup(*levels)
        .agg(depth.alias("depth"), total_invoices(), total_units(), total_sales())
        .select("depth", *levels, "total_invoices", "total_units", "total_sales")
    )


def payment_cube(star: StarSchema) -> DataFrame:
    """Cube sales by department, payment method and channel. ``rolled_up`` is the ``grouping_id`` bitmask.

    Each measure is cubed separately from its own finest grain, because two distinct counts in one
    cube would expand every row 24 times.
    """
    dimensions = ["departamento", "metodo_pago", "tipo_compra"]
    sales = materialize(
        star.sales(*dimensions, "cliente_id").drop("fact_rows", "unidades")
    )

    def build_cube(df: DataFrame, measure: Column) -> DataFrame:
        return df.cube(*dimensions).agg(
            F.grouping_id().cast("int").alias("rolled_up"), measure
        )

    cubes = union_by_name(
        build_cube(sales.select(*dimensions, "factura").distinct(), total_invoices()),
        build_cube(
            sales.select(*dimensions, "cliente_id").distinct(), customer_count()
        ),
        build_cube(
            sales.groupBy(*dimensions).agg(exact_sum("subtotal").alias("subtotal")),
            total_sales(),
        ),
    )
    measures = ("total_invoices", "customer_count", "total_sales")
    return cubes.groupBy("rolled_up", *dimensions).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def customer_category_sales(star: StarSchema) -> DataFrame:
    """Aggregate sales by customer type, document type and category, using current dimension values."""
    return (
        adaptive_skew_join(
            star.sales("cliente_id", "categoria"),
            star.customers,
            ["cliente_id"],
            "left",
        )
        .groupBy("tipo_cliente", "tipo_documento", "categoria")
        .agg(customer_count(), total_invoices(), total_sales())
    )


def seller_ranking(star: StarSchema) -> DataFrame:
    """Rank sellers within each department and month, and include their rank in the previous calendar month."""
    sellers = materialize(
        get_priced_sales(star, "periodo", "departamento", "vendedor")
        .filter(F.col("vendedor") != UNKNOWN_SELLER)
        .groupBy("periodo", "departamento", "vendedor")
        .agg(total_invoices(), total_sales())
    )
    prior_month_window = (
        Window.partitionBy("departamento", "vendedor")
        .orderBy(month_number("periodo"))
        .rangeBetween(-1, -1)
    )
    rank = F.col("rank").cast("int")
    return rank_descending(
        sellers, ["periodo", "departamento"], "total_sales", "rank"
    ).select(
        *sellers.columns,
        rank.alias("sales_rank"),
        F.max(rank).over(prior_month_window).alias("previous_rank"),
    )


def category_growth(star: StarSchema) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and year-to-date sales per category and month."""
    category_window = Window.partitionBy("categoria").orderBy(month_number("periodo"))
    ytd_window = Window.partitionBy("categoria", F.year("periodo")).orderBy("periodo")

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_sales = F.max("total_sales").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("total_sales", prior_sales)

    return (
        get_priced_sales(star, "periodo", "categoria")
        .groupBy("categoria", "periodo")
        .agg(total_sales())
        .withColumns(
            {
                "month_ratio": compute_growth_ratio(1),
                "year_ratio": compute_growth_ratio(12),
                "year_to_date": F.sum(whole_cents("total_sales")).over(ytd_window)
                / 100,
            }
        )
    )


def year_on_year_bridge(star: StarSchema) -> DataFrame:
    """Decompose the year-over-year change in each category's monthly sales into four effects.

    Products sold in both months contribute a volume effect, at the prior year's mean price, and a price
    effect. The rest count as gained or dropped. The price effect absorbs rounding, so the four sum to the
    total change. A category missing from either month has 0 sales for that month. Returns are excluded,
    as are comparisons in which either month falls before the first or after the last month with sales.
    """
    is_paid = (F.col("unidades") > 0) & (F.col("subtotal") > 0)
    monthly = materialize(
        drop_null_keys(
            star.sales("periodo", "producto", lines_where=is_paid), ["periodo"]
        )
        .groupBy("producto", "periodo")
        .agg(F.sum("unidades").alias("units"), money_sum("subtotal").alias("sales"))
    )
    first_month, last_month = (
        monthly.agg(agg_func("periodo")).scalar() for agg_func in (F.min, F.max)
    )
    prior_year = monthly.withColumn(
        "periodo", F.add_months("periodo", 12)
    ).withColumnsRenamed({"units": "prior_units", "sales": "prior_sales"})
    products = (
        union_by_name(monthly, prior_year)
        .filter(F.col("periodo").between(F.add_months(first_month, 12), last_month))
        .groupBy("producto", "periodo")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("units", "sales", "prior_units", "prior_sales")
            )
        )
    )

    def sum_or_zero(amount: Column) -> Column:
        return F.coalesce(money_sum(amount), F.lit(0.0))

    sales = F.col("sales")
    prior_sales = F.col("prior_sales")
    units_delta = F.col("units") - F.col("prior_units")
    explained_cents = sum(
        map(
            whole_cents,
            ("prior_sales", "gained_effect", "dropped_effect", "volume_effect"),
        )
    )
    return (
        adaptive_skew_join(products, star.products, ["producto"])
        .groupBy("categoria", "periodo")
        .agg(
            sum_or_zero(prior_sales).alias("prior_sales"),
            sum_or_zero(sales).alias("total_sales"),
            sum_or_zero(F.when(prior_sales.isNull(), sales)).alias("gained_effect"),
            sum_or_zero(F.when(sales.isNull(), -prior_sales)).alias("dropped_effect"),
            sum_or_zero(units_delta * prior_sales / F.col("prior_units")).alias(
                "volume_effect"
            ),
        )
        .withColumn(
            "price_effect", (whole_cents("total_sales") - explained_cents) / 100
        )
    )


def daily_moving_averages(star: StarSchema) -> DataFrame:
    """Compute daily sales per department with 7- and 28-day moving averages.

    Missing days between a department's first and last sale are filled with zero.
    """
    daily = (
        get_priced_sales(star, "fecha_orden", "departamento")
        .groupBy("departamento", "fecha_orden")
        .agg(money_sum("subtotal").alias("sold"))
    )
    next_sale_date = F.lead("fecha_orden").over(
        Window.partitionBy("departamento").orderBy("fecha_orden")
    )
    gap_filled = (
        daily.withColumn(
            "until", F.coalesce(F.date_sub(next_sale_date, 1), "fecha_orden")
        )
        .withColumn("order_day", F.explode(F.sequence("fecha_orden", "until")))
        .select(
            "departamento",
            "order_day",
            F.when(F.col("order_day") == F.col("fecha_orden"), F.col("sold"))
            .otherwise(0.0)
            .alias("day_sales"),
        )
    )
    window = Window.partitionBy("departamento").orderBy("order_day")
    return gap_filled.withColumns(
        {
            f"average_{days}": F.sum(whole_cents("day_sales")).over(
                window.rowsBetween(1 - days, 0)
            )
            / 100
            / days
            for days in (7, 28)
        }
    )
