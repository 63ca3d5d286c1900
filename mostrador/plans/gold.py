"""Transformations for the purchase fact table and its monthly report. These functions perform no writes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum
from mostrador.operators.columns import Schema
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.lookup import prefilter_by_keys
from mostrador.schemas import FACT_SCHEMA, FACT_PURCHASE_SCHEMA

# Lines are not sorted by invoice, so more ranges add per-row comparisons with little data skipping.
_INVOICE_RANGES = 4


def join_purchase_lines(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Join purchases to lines on invoice. Unmatched rows are dropped; a reused invoice fans out its lines."""
    return adaptive_skew_join(purchases, lines, ["factura"])


def gold_fact(
    purchases: DataFrame, lines: DataFrame, columns: Schema = FACT_SCHEMA
) -> DataFrame:
    """Build the fact table with one row per purchase and invoice line."""
    line_columns = [name for name in columns if name not in FACT_PURCHASE_SCHEMA]
    joined = join_purchase_lines(
        purchases.select(*FACT_PURCHASE_SCHEMA), lines.select("factura", *line_columns)
    )
    return joined.select(*columns)


def partial_fact(some_purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Build :func:`gold_fact` for a small, materialized subset of purchases.

    Lines are prefiltered by invoice to avoid shuffling those of other purchases.
    """
    return gold_fact(
        some_purchases,
        prefilter_by_keys(lines, some_purchases, "factura", _INVOICE_RANGES),
    )


def with_product_names(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Return the fact table's business columns, with ``producto`` added after ``producto_id``."""
    columns = list(FACT_SCHEMA)
    columns.insert(columns.index("producto_id") + 1, "producto")
    return adaptive_skew_join(
        fact, products.select("producto_id", "producto"), ["producto_id"]
    ).select(*columns)


def total_invoices() -> Column:
    return F.count_distinct("factura").alias("total_invoices")


def total_sales() -> Column:
    return money_sum("subtotal").alias("total_sales")


def total_units() -> Column:
    return F.sum("unidades").alias("total_units")


def customer_count() -> Column:
    return F.count_distinct("cliente_id").alias("customer_count")


def monthly_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("periodo").agg(total_invoices(), total_sales())


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Return invoice counts and sales per month in ascending order, with the null period first."""
    return monthly_totals(fact).orderBy(F.asc_nulls_first("periodo"))
