"""Approximate aggregations using bounded-size sketches, and deterministic stratified sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum
from mostrador.functions.months import month_number
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.joins import null_safe_join
from mostrador.operators.ordering import hash_block
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema

# 2**14 registers give a standard error of 0.8%; estimates are nearly exact at low cardinality.
_HLL_BITS = 14
# Tracking this many values bounds the count error at 3.5 / 4,096 of the rows (under 0.1%).
_TRACKED_VALUES = 3000
_MERGE_FAN_IN = 256


def _build_hll_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch, hashing values first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_BITS)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union makes the result depend only on the registers, not insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def monthly_distinct_counts(star: StarSchema) -> DataFrame:
    """Estimate distinct invoices, customers and products per month; the final shuffle moves only sketches."""
    metrics = {
        "approx_invoices": "factura",
        "approx_customers": "cliente_id",
        "approx_products": "producto",
    }
    return (
        star.sales("periodo", "cliente_id", "producto")
        .groupBy("periodo")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            *(
                _estimate_distinct_count(_build_hll_sketch(column)).alias(name)
                for name, column in metrics.items()
            ),
        )
    )


def build_customer_sketches(star: StarSchema) -> DataFrame:
    """Build a mergeable HLL sketch of customers (at most 16 kB) per department and month."""
    return (
        drop_null_keys(star.purchases, ["cliente_id", "periodo"])
        .groupBy("departamento", "periodo")
        .agg(
            F.count("*").alias("purchase_count"),
            _build_hll_sketch("cliente_id").alias("customers"),
        )
    )


def window_customers(sketches: DataFrame, months: int = 3) -> DataFrame:
    """Estimate distinct customers over the trailing ``months`` and to date, using only the monthly sketches."""
    window = Window.partitionBy("departamento").orderBy(month_number("periodo"))

    def estimate_customers_since(start: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(window.rangeBetween(start, 0))
        )

    return sketches.select(
        "departamento",
        "periodo",
        "purchase_count",
        estimate_customers_since(1 - months).alias("window_customers"),
        estimate_customers_since(Window.unboundedPreceding).alias("customers_to_date"),
    )


def invoice_quantiles(star: StarSchema) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of invoice amounts, with a rank error within 0.1%."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], accuracy=2000
    )
    return (
        star.sales("periodo", "tipo_compra", lines_where=F.isnotnull("subtotal"))
        .groupBy("periodo", "tipo_compra", "factura")
        .agg(money_sum("subtotal").alias("amount"))
        .groupBy("periodo", "tipo_compra")
        .agg(
            F.count("*").alias("invoice_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.0075) -> DataFrame:
    """Find values of ``key`` with an estimated row share of at least ``min_share``, in a single pass.

    Per-task top-k sketches are merged in two stages, so no single task has to read all of them.
    """
    top_k = int(1 / min_share) + 1
    merge_bucket = (F.spark_partition_id() % _MERGE_FAN_IN).alias("part")
    return (
        drop_null_keys(df, [key])
        .select(F.col(key).cast("string").alias("value"), merge_bucket)
        .groupBy("part")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_TRACKED_VALUES})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(key).alias("key_name"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_VALUES})").alias("sketch"),
        )
        .select("*", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(F.col("count") >= F.col("total_rows") * min_share)
        .select("key_name", "item", "count", "total_rows")
        .withColumnsRenamed({"item": "key_value", "count": "approx_rows"})
    )


def audit_sample(star: StarSchema, one_in: int = 50, seed: int = 0) -> DataFrame:
    """Sample exactly one in ``one_in`` invoices, rounded up, stratified by month and channel.

    Selects the invoices with the lowest hashes in each stratum. Row counts per hash block identify
    the few candidate blocks, and only those are sorted, each independently.
    """
    stratum_keys = ["periodo", "tipo_compra"]
    sample_hash = F.xxhash64(F.lit(seed), F.struct(*stratum_keys), "factura")
    invoices = materialize(
        star.sales(*stratum_keys)
        .groupBy(*stratum_keys, "factura")
        .agg(
            F.sum("fact_rows").alias("line_count"),
            money_sum("subtotal").alias("amount"),
        )
        .withColumns({"ticket": sample_hash, "block": hash_block(sample_hash)})
    )
    stratum_window = Window.partitionBy(*stratum_keys)
    block_offset = F.sum("count").over(stratum_window.orderBy("block")) - F.col("count")
    sample_size = F.ceil(F.col("stratum_invoices") / one_in)
    candidate_blocks = (
        invoices.groupBy(*stratum_keys, "block")
        .count()
        .withColumns(
            {
                "stratum_invoices": F.sum("count").over(stratum_window),
                "earlier": block_offset,
            }
        )
        .filter(F.col("earlier") < sample_size)
    )
    rank_in_block = F.row_number().over(
        Window.partitionBy(*stratum_keys, "block").orderBy("ticket", "factura")
    )
    return (
        null_safe_join(invoices, candidate_blocks, [*stratum_keys, "block"])
        .withColumn("place", F.col("earlier") + rank_in_block)
        .filter(F.col("place") <= sample_size)
        .select(*stratum_keys, "factura", "stratum_invoices", "line_count", "amount")
    )
