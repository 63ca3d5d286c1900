"""Demand forecasting and price elasticity estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import date_literal, month_number, shift_month
from mostrador.functions.text import has_text
from mostrador.operators.joins import adaptive_skew_join
from mostrador.reports.products import get_paid_lines
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema

# Monthly units at which a category's own seasonality and growth get 50% weight.
_CREDIBILITY_UNITS = 5000


def forecast_units(star: StarSchema, first_month: date, months: int = 3) -> DataFrame:
    """Forecast units per category for up to twelve ``months``, alongside actual units sold.

    The forecast is the last year's monthly mean, multiplied by the seasonal index of the same month
    a year ago and by year-over-year growth. For small categories, both factors are shrunk towards
    the all-category values. Seasonality needs one year of history and growth two; they default to 1.
    """
    if not 1 <= months <= 12:
        raise ValueError("a forecast reaches one to twelve months ahead")
    monthly_units = materialize(
        star.sales("periodo", "categoria", lines_where=F.col("unidades") > 0)
        .filter(F.isnotnull("periodo") & has_text("categoria"))
        .groupBy(
            "categoria",
            (month_number(date_literal(first_month)) - month_number("periodo")).alias(
                "age"
            ),
        )
        .agg(F.sum("unidades").alias("units"))
    )

    def sum_units(min_age: int, max_age: int) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("age").between(min_age, max_age), F.col("units"))),
            F.lit(0),
        )

    history_aggs = [
        F.max("age").alias("months_known"),
        sum_units(1, 12).alias("last_year"),
        sum_units(13, 24).alias("year_before"),
        F.array(*(sum_units(12 - step, 12 - step) for step in range(months))).alias(
            "year_ago"
        ),
    ]
    overall = monthly_units.agg(*history_aggs).first()
    history_months = F.col("months_known")
    level = F.col("last_year") / F.least("months_known", F.lit(12))

    def shrink_ratio(
        units: Column,
        base: Column,
        overall_units: int,
        overall_base: float,
        min_months: int,
    ) -> Column:
        """Shrink ``units / base`` towards the same ratio across all categories."""
        prior = (
            overall_units / overall_base
            if overall_base and overall.months_known >= min_months
            else 1.0
        )
        return F.when(
            history_months >= min_months,
            (units + prior * _CREDIBILITY_UNITS) / (base + _CREDIBILITY_UNITS),
        ).otherwise(prior)

    growth = shrink_ratio(
        F.col("last_year") / 12,
        F.col("year_before") / 12,
        overall.last_year,
        overall.year_before,
        min_months=24,
    )

    def forecast_month(step: int) -> Column:
        seasonal_index = shrink_ratio(
            F.col("year_ago")[step],
            level,
            overall.year_ago[step],
            overall.last_year / 12,
            min_months=12,
        )
        return F.struct(
            date_literal(shift_month(first_month, step)).alias("periodo"),
            F.col("actual")[step].alias("actual_units"),
            (level * seasonal_index * growth).alias("forecast_units"),
        )

    return (
        monthly_units.groupBy("categoria")
        .agg(
            *history_aggs,
            F.array(*(sum_units(-step, -step) for step in range(months))).alias(
                "actual"
            )
        )
        .filter(history_months > 0)
        .select("categoria", F.inline(F.array(*map(forecast_month, range(months)))))
    )


def price_elasticities(star: StarSchema) -> DataFrame:
    """Estimate elasticity per category by regressing log units on log price with product fixed effects.

    The slope is the sum of the within-product centred cross-products divided by the sum of the
    centred squares, so two aggregations solve it exactly for any number of products.
    """
    log_units = F.log("unidades")
    log_price = F.log("precio_unitario")
    has_price_variation = F.min("precio_unitario") < F.max("precio_unitario")
    product_stats = (
        get_paid_lines(star)
        .groupBy("producto")
        .agg(
            F.count("*").alias("lines"),
            F.when(has_price_variation, F.regr_sxy(log_units, log_price)).alias(
                "cross_products"
            ),
            F.when(has_price_variation, F.regr_sxx(log_units, log_price)).alias(
                "squares"
            ),
        )
    )
    return (
        adaptive_skew_join(product_stats, star.products, ["producto"])
        .groupBy("categoria")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("product_count"),
            F.round(F.try_divide(F.sum("cross_products"), F.sum("squares")), 6).alias(
                "elasticity"
            ),
        )
    )
