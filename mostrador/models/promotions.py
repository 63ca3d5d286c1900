"""Promotion uplift estimation against a non-promoted baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.joins import null_safe_join, adaptive_skew_join
from mostrador.reports.products import get_invoice_months, get_paid_lines
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema

# Number of control lines at which a product's own mean units per line gets 50% weight.
_CREDIBILITY_LINES = 10


def _median_price(price: Column) -> Column:
    return F.percentile_approx(price, 0.5, 200)


def _with_repaired_prices(lines: DataFrame) -> DataFrame:
    """Correct misplaced decimal points using the median price for the same product and promotion.

    No line is dropped, and ``stated`` keeps the original subtotal. Detecting an outlier requires
    at least three lines in the group.
    """
    group_keys = ["producto", "oferta_id"]
    median_prices = lines.groupBy(*group_keys).agg(
        F.when(F.count("*") > 2, _median_price(F.col("precio_unitario"))).alias("peer")
    )
    scale = F.coalesce(
        F.pow(10, F.round(F.log10(F.col("precio_unitario") / F.col("peer")))),
        F.lit(1.0),
    )
    has_decimal_error = (scale != 1) & (
        F.col("precio_unitario") / scale / F.col("peer")
    ).between(0.5, 2)
    correction_factor = F.when(has_decimal_error, scale).otherwise(1.0)
    repaired_columns = {
        name: F.col(name) / correction_factor
        for name in ("precio_unitario", "subtotal")
    }
    return (
        null_safe_join(lines, median_prices, group_keys)
        .withColumns(repaired_columns | {"stated": F.col("subtotal")})
        .drop("peer")
    )


def _with_expected_sales(lines: DataFrame) -> DataFrame:
    """Return the lines of promoted invoices with the units and sales expected without promotions.

    Products that only sold on promotion fall back to their subcategory's median price, and months
    without control lines get no seasonal adjustment. Lines that still have no baseline are dropped.
    """
    is_control = F.col("promoted_lines") == 0
    is_regular = F.isnull("oferta_id")
    prior_units = lines.filter(is_control).select(F.avg("unidades")).scalar()
    regular_price = _median_price(F.when(is_regular, F.col("precio_unitario")))
    subcategory_prices = lines.groupBy("subcategoria").agg(
        regular_price.alias("group_price")
    )
    product_stats = lines.groupBy("producto", "subcategoria").agg(
        F.sum(F.when(is_control, F.col("unidades")).otherwise(0)).alias("units"),
        F.count_if(is_control).alias("lines"),
        regular_price.alias("own_price"),
    )
    baseline_units = (F.col("units") + prior_units * _CREDIBILITY_LINES) / (
        F.col("lines") + _CREDIBILITY_LINES
    )
    baselines = null_safe_join(
        product_stats, subcategory_prices, ["subcategoria"]
    ).select(
        "producto",
        baseline_units.alias("usual_units"),
        (baseline_units * F.coalesce("own_price", "group_price")).alias("usual_sales"),
    )
    lines_with_baseline = materialize(
        adaptive_skew_join(lines, baselines.dropna(), ["producto"]).drop(
            "producto", "subcategoria"
        )
    )
    seasonal_indices = (
        lines_with_baseline.filter(is_control)
        .groupBy("periodo")
        .agg(
            (F.sum("unidades") / F.sum("usual_units")).alias("units_season"),
            (F.sum("subtotal") / F.sum("usual_sales")).alias("sales_season"),
        )
    )
    return adaptive_skew_join(
        lines_with_baseline.filter(~is_control), seasonal_indices, ["periodo"], "left"
    ).withColumns(
        {
            "expected_units": F.col("usual_units")
            * F.coalesce("units_season", F.lit(1.0)),
            "expected_sales": F.col("usual_sales")
            * F.coalesce("sales_season", F.lit(1.0)),
        }
    )


def shrink_estimates(
    estimates: DataFrame, value_column: str, variance_column: str
) -> DataFrame:
    """Apply empirical Bayes shrinkage towards the overall mean and update each estimate's variance.

    The shrinkage factor is the share of an estimate's total variance that is sampling noise, so
    estimates with zero variance are unchanged. ``estimates`` should be materialized.
    """
    overall = estimates.agg(
        F.avg(value_column).alias("mean"),
        F.greatest(F.var_samp(value_column) - F.avg(variance_column), F.lit(0.0)).alias(
            "real_spread"
        ),
        F.try_divide(F.avg(variance_column), F.count("*")).alias("mean_variance"),
    ).first()
    sampling_variance = F.col(variance_column)
    mean = F.lit(overall.mean)
    shrinkage = F.coalesce(
        F.try_divide(sampling_variance, sampling_variance + overall.real_spread),
        F.lit(0.0),
    )
    return estimates.withColumns(
        {
            value_column: F.col(value_column)
            + shrinkage * (mean - F.col(value_column)),
            variance_column: (1 - shrinkage) * sampling_variance
            + shrinkage**2 * F.lit(overall.mean_variance),
        }
    )


def promotion_uplift(star: StarSchema) -> DataFrame:
    """Estimate each promotion's incremental units and sales, with a standard error.

    Invoices without any promotion are the control group, which provides per-product baselines and
    monthly seasonal indices. A promoted line is credited only with sales above its baseline, since
    it may have replaced another purchase. The shortfall on the invoice's other lines
    (cannibalization) is split evenly among its promoted lines as ``displaced_sales``. This is the
    noisiest component, so it is shrunk towards the mean across promotions.

    Returns one row per promotion. Product returns, gifts, malformed lines and lines without a
    baseline are reported in ``unmeasured_lines`` and ``unmeasured_sales``. Uplift is null for a
    promotion with no measurable lines.
    """
    paid_lines = get_paid_lines(star).select(
        "factura", "producto", "oferta_id", "unidades", "precio_unitario", "subtotal"
    )
    lines = adaptive_skew_join(
        _with_repaired_prices(paid_lines),
        star.products.select("producto", "subcategoria"),
        ["producto"],
    )
    promoted_counts = paid_lines.groupBy("factura").agg(
        F.count("oferta_id").alias("promoted_lines")
    )
    invoices = promoted_counts.join(get_invoice_months(star), "factura", "left")
    measured_lines = _with_expected_sales(
        materialize(adaptive_skew_join(lines, invoices, ["factura"]))
    )

    line_uplift = F.col("subtotal") - F.col("expected_sales")
    shortfalls = (
        measured_lines.filter(F.isnull("oferta_id"))
        .groupBy("factura")
        .agg((-F.sum(line_uplift) / F.max("promoted_lines")).alias("displaced"))
    )
    displaced_per_line = F.coalesce("displaced", F.lit(0.0))
    promotion_stats = materialize(
        adaptive_skew_join(
            drop_null_keys(measured_lines, ["oferta_id"]),
            shortfalls,
            ["factura"],
            "left",
        )
        .groupBy("oferta_id")
        .agg(
            F.count("*").alias("measured_lines"),
            F.count_if(F.col("stated") != F.col("subtotal")).alias("repriced_lines"),
            money_sum("stated").alias("stated_sales"),
            F.round(F.sum(F.col("unidades") - F.col("expected_units")), 2).alias(
                "extra_units"
            ),
            money_sum("subtotal").alias("promoted_sales"),
            money_sum("expected_sales").alias("expected_sales"),
            F.avg(displaced_per_line).alias("displaced"),
            (F.var_samp(displaced_per_line) / F.count("*")).alias("displaced_variance"),
            (F.var_samp(line_uplift) / F.count("*")).alias("gain_variance"),
        )
    )
    line_count = F.col("measured_lines")
    displaced_sales = F.round(F.col("displaced") * line_count, 2)
    standard_error = (
        F.sqrt(F.col("gain_variance") + F.col("displaced_variance")) * line_count
    )
    pooled_stats = shrink_estimates(promotion_stats, "displaced", "displaced_variance")
    all_promotions = (
        drop_null_keys(star.lines, ["oferta_id"])
        .groupBy("oferta_id")
        .agg(F.count("*").alias("all_lines"), money_sum("subtotal").alias("all_sales"))
        .join(pooled_stats, "oferta_id", "left")
        .fillna(0, ["measured_lines", "repriced_lines", "stated_sales", "all_sales"])
    )
    return all_promotions.select(
        "oferta_id",
        "measured_lines",
        "repriced_lines",
        (F.col("all_lines") - line_count).alias("unmeasured_lines"),
        F.round(F.col("all_sales") - F.col("stated_sales"), 2).alias(
            "unmeasured_sales"
        ),
        "extra_units",
        "promoted_sales",
        "expected_sales",
        displaced_sales.alias("displaced_sales"),
        F.round(
            F.col("promoted_sales") - F.col("expected_sales") - displaced_sales, 2
        ).alias("net_uplift"),
        F.round(standard_error, 2).alias("standard_error"),
    )
