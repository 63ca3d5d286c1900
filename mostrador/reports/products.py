"""Product reports: best sellers, prices and promotions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum, whole_cents
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.dedup import latest_per_key
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import running_totals
from mostrador.plans.gold import total_sales, total_units
from mostrador.reports.sales import get_priced_sales
from mostrador.star import StarSchema

# ABC class thresholds, applied to the cumulative sales percentage of all higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def get_paid_lines(star: StarSchema) -> DataFrame:
    """Return lines with positive units and price, excluding returns, free items and unparseable values."""
    return star.lines.filter((F.col("unidades") > 0) & (F.col("precio_unitario") > 0))


def get_invoice_months(star: StarSchema) -> DataFrame:
    """Return the earliest month of each dated invoice, so reused invoice numbers don't cause join fan-out."""
    dated_purchases = drop_null_keys(star.purchases, ["periodo"])
    return dated_purchases.groupBy("factura").agg(F.min("periodo").alias("periodo"))


def top_products(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by sales per category and month.

    Each task applies the limit locally before the ranking shuffle.
    """
    by_month_and_product = get_priced_sales(star, "periodo", "producto").groupBy(
        "periodo", "producto"
    )
    rank_window = Window.partitionBy("periodo", "categoria").orderBy(
        F.desc("total_sales"), "producto"
    )
    return (
        adaptive_skew_join(
            by_month_and_product.agg(total_units(), total_sales()),
            star.products,
            ["producto"],
        )
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= count)
        .select(
            "periodo",
            "categoria",
            "sales_rank",
            "producto",
            "total_units",
            "total_sales",
        )
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Rank products with positive sales, highest first, and assign ABC classes by cumulative share."""
    products = (
        star.sales("producto")
        .groupBy("producto")
        .agg(total_sales())
        .filter(F.col("total_sales") > 0)
    )
    cents = whole_cents("total_sales")
    ranked = running_totals(
        products,
        [],
        [F.desc("total_sales"), "producto"],
        {"sales_rank": F.lit(1), "cents": cents},
    )
    scaled_preceding_cents = (F.col("cents") - cents) * 100
    total_cents = F.col("cents_total")
    return ranked.select(
        "producto",
        "total_sales",
        "sales_rank",
        (F.col("cents") / total_cents).alias("cumulative_share"),
        F.when(scaled_preceding_cents < total_cents * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_cents < total_cents * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_changes(star: StarSchema) -> DataFrame:
    """Return changes in each product's list price, defined as its most frequent non-promotional price in a month."""
    regular_lines = star.lines.filter(
        (F.col("precio_unitario") > 0) & F.isnull("oferta_id")
    )
    price_counts = (
        adaptive_skew_join(regular_lines, get_invoice_months(star), ["factura"])
        .groupBy("producto", "periodo", F.col("precio_unitario").alias("list_price"))
        .count()
    )
    product_window = Window.partitionBy("producto").orderBy("periodo")
    return (
        latest_per_key(price_counts, ["producto", "periodo"], ["count", "list_price"])
        .select(
            "producto",
            "periodo",
            F.lag("periodo").over(product_window).alias("previous_periodo"),
            F.lag("list_price").over(product_window).alias("previous_price"),
            "list_price",
        )
        .filter(F.col("list_price") != F.col("previous_price"))
        .withColumn("price_ratio", F.col("list_price") / F.col("previous_price"))
    )


def promotion_comparison(star: StarSchema) -> DataFrame:
    """Compare each promotion's prices and units with the non-promotional baseline for the same products."""
    lines = get_paid_lines(star)
    baselines = (
        lines.filter(F.isnull("oferta_id"))
        .groupBy("producto")
        .agg(
            F.avg("precio_unitario").alias("usual_price"),
            F.avg("unidades").alias("usual_units"),
        )
    )
    has_baseline = F.isnotnull("usual_price")
    return (
        adaptive_skew_join(
            drop_null_keys(lines, ["oferta_id"]), baselines, ["producto"], "left"
        )
        .groupBy("oferta_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("producto").alias("product_count"),
            total_sales(),
            (
                F.sum(F.when(has_baseline, F.col("precio_unitario")))
                / F.sum("usual_price")
            ).alias("price_ratio"),
            (
                F.sum(F.when(has_baseline, F.col("unidades"))) / F.sum("usual_units")
            ).alias("units_ratio"),
        )
    )


def return_rates(star: StarSchema) -> DataFrame:
    """Compute units sold, units returned and refunds per category and month.

    A return is a line with negative units. Other reports net returns against sales, which hides them.
    """
    units = F.col("unidades").cast("bigint")
    dated_lines = adaptive_skew_join(
        star.lines.filter(units != 0), get_invoice_months(star), ["factura"]
    )
    return (
        adaptive_skew_join(dated_lines, star.products, ["producto"])
        .groupBy("categoria", "periodo")
        .agg(
            F.sum(F.greatest(units, F.lit(0))).alias("units_sold"),
            F.sum(F.greatest(-units, F.lit(0))).alias("units_returned"),
            F.coalesce(
                money_sum(F.when(units < 0, -F.col("subtotal"))), F.lit(0.0)
            ).alias("refunds"),
        )
        .withColumn("return_rate", F.try_divide("units_returned", "units_sold"))
    )
