"""Key integrity checks: duplicates, sequence gaps, orphans and lines dropped or fanned out by joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum
from mostrador.functions.parsing import parse_decimal
from mostrador.functions.text import has_text
from mostrador.operators.columns import drop_null_keys, union_by_name
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import with_previous_row
from mostrador.plans import silver
from mostrador.sources.scratch import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated values of each key column; a ``variant_count`` of 1 means exact duplicate rows."""
    distinct_row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_values = distinct_row_counts.unpivot(
        "copies",
        [F.col(key).cast("string").alias(key) for key in keys],
        "key_name",
        "key_value",
    )
    return (
        drop_null_keys(key_values, ["key_value"])
        .groupBy("key_name", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
    )


def find_missing_sale_numbers(raw_purchases: DataFrame) -> DataFrame:
    """Return gaps in the sequence of parsed sale numbers, with the order dates of the adjacent sales.

    The ``cause`` is ``absent``, or ``unreadable`` for a single number that appears in the extract with
    extra characters; in that case both dates come from that purchase. Gaps are detected between
    consecutive rows and kept as ranges, so a very large outlier adds only one row.
    """
    extracted_number = F.regexp_extract(
        "venta_id", r"\A[^0-9]*([0-9]+)[^0-9]*\z", 1
    ).try_cast("bigint")
    sales = materialize(
        silver.parse_purchases(raw_purchases.withColumn("digits", extracted_number))
        .groupBy(F.coalesce("venta_id", "digits").alias("number"))
        .agg(
            F.min("fecha_orden").alias("ordered"), F.count("venta_id").alias("readable")
        )
        .filter(F.isnotnull("number"))
    )
    number = F.col("number")
    prev_number = F.col("previous.number")
    gaps = (
        with_previous_row(sales, [], ["number"])
        .filter(prev_number + 1 < number)
        .select(
            (prev_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            F.try_subtract(number - 1, prev_number).alias("missing_count"),
            F.col("previous.ordered").alias("ordered_before"),
            F.col("ordered").alias("ordered_after"),
            F.lit("absent").alias("cause"),
        )
    )
    malformed = sales.filter("readable = 0").select(
        number, number, F.lit(1), "ordered", "ordered", F.lit("unreadable")
    )
    return gaps.union(malformed)


def reconcile_invoices(typed_purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile each invoice's header total with its line total, and flag orphans on either side.

    Both inputs are unioned and aggregated together, which takes one shuffle and avoids join fan-out.
    """
    headers = typed_purchases.select(
        "factura",
        F.lit(True).alias("is_header"),
        parse_decimal("subtotal").alias("stated"),
    )
    combined = union_by_name(
        headers, lines.select("factura", F.lit(False).alias("is_header"), "subtotal")
    )
    invoices = (
        drop_null_keys(combined, ["factura"])
        .groupBy("factura")
        .agg(
            F.count_if("is_header").alias("purchase_count"),
            F.count_if(~F.col("is_header")).alias("line_count"),
            money_sum("stated").alias("header_total"),
            money_sum("subtotal").alias("line_total"),
            F.count("subtotal").alias("priced_lines"),
        )
    )
    outcome = (
        F.when(F.col("purchase_count") == 0, "no_purchase")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("purchase_count") > 1, "repeated")
        .when(
            F.isnull("header_total") | (F.col("priced_lines") < F.col("line_count")),
            "unpriced",
        )
        .when(F.col("header_total") != F.col("line_total"), "mismatch")
        .otherwise("ok")
    )
    return invoices.withColumn("outcome", outcome).drop("priced_lines")


def compute_line_losses(typed_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count and total the raw lines that the fact table loads once, duplicates or drops, per store."""
    purchase_counts = purchases.groupBy("factura").agg(F.count("*").alias("purchases"))
    lines = typed_lines.select(
        "tienda", "factura", "subtotal", F.isnotnull("producto").alias("has_product")
    )
    outcome = (
        F.when(~F.col("has_product"), "no_product")
        .when(F.isnull("factura"), "no_invoice")
        .when(F.isnull("purchases"), "no_purchase")
        .when(F.col("purchases") > 1, "multiplied")
        .otherwise("loaded")
    )
    return (
        adaptive_skew_join(lines, purchase_counts, ["factura"], "left")
        .groupBy("tienda", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("line_count"),
            money_sum("subtotal").alias("amount"),
            F.coalesce(
                F.sum(F.when(F.col("has_product"), F.col("purchases"))), F.lit(0)
            ).alias("fact_rows"),
        )
    )


def find_category_conflicts(typed_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Find products with conflicting categories, and check whether the dimension uses the most frequent one."""
    categorized = typed_lines.filter(
        F.isnotnull("producto") & has_text("categoria") & has_text("subcategoria")
    )
    frequency_sort_key = F.struct(
        (-F.col("count")).alias("fewer"), "categoria", "subcategoria"
    )
    conflicts = (
        categorized.groupBy("producto", "categoria", "subcategoria")
        .count()
        .groupBy("producto")
        .agg(
            F.count("*").alias("pair_count"),
            F.sum("count").alias("line_count"),
            F.min(frequency_sort_key).alias("usual"),
        )
        .filter(F.col("pair_count") > 1)
    )
    matches_mode = F.equal_null("categoria", "usual.categoria") & F.equal_null(
        "subcategoria", "usual.subcategoria"
    )
    return adaptive_skew_join(conflicts, products, ["producto"]).select(
        "producto",
        "pair_count",
        "line_count",
        F.col("usual.categoria").alias("usual_categoria"),
        F.col("usual.subcategoria").alias("usual_subcategoria"),
        (-F.col("usual.fewer")).alias("usual_lines"),
        matches_mode.alias("dimension_agrees"),
    )
