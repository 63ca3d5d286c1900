"""Job entry points that run each model on the current extract of a data directory.

Models that predict future outcomes are backtested on the extract's last months, which are excluded from training.
"""

from pyspark.sql import DataFrame, SparkSession

from mostrador.functions.months import shift_month
from mostrador.models import (
    categories,
    customers,
    demand,
    promotions,
    recommendations,
    shipping,
)
from mostrador.sources.extracts import EXTRACT_DATE
from mostrador.star import get_current_star_schema

LAST_HALF_YEAR = shift_month(EXTRACT_DATE, -5)
LAST_QUARTER = shift_month(EXTRACT_DATE, -2)


def slow_shipping_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent order's probability of falling into the slowest shipping band.

    High-risk orders can then be expedited, or the customer notified. The last six months are scored,
    and ``is_slow`` holds the actual outcome where it is known.
    """
    return shipping.predict_slow_shipping(
        get_current_star_schema(spark, data_dir), LAST_HALF_YEAR
    )


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on product names and predict a category for each unlabelled product.

    Products without a category are missing from category reports. About a fifth of the labelled products
    are held out and also scored, so that accuracy can be measured.
    """
    return categories.predict_categories(get_current_star_schema(spark, data_dir))


def customer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each existing customer's probability of buying again within six months.

    Low scores identify win-back targets. The last six months are held out, and ``came_back``
    holds the actual outcome for that period.
    """
    return customers.predict_returns(
        get_current_star_schema(spark, data_dir), LAST_HALF_YEAR
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM).

    Five segments are easier to target than 125 RFM score combinations. Metrics are log-scaled
    so that a few very large buyers don't dominate the clustering.
    """
    return customers.segment_customers(
        get_current_star_schema(spark, data_dir), EXTRACT_DATE
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they have not bought yet.

    Product popularity is weighted by the customer's subcategory affinity. The last six months are held
    out for evaluation. The walk-in ID is excluded because it is shared by many customers.
    """
    return recommendations.recommend_products(
        get_current_star_schema(spark, data_dir), LAST_HALF_YEAR
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units per category for three months, alongside actual units sold.

    Stock is ordered a quarter ahead. The extract's last quarter is forecast from the preceding months,
    so the forecast error can be computed for each row. Returns are not netted.
    """
    return demand.forecast_units(get_current_star_schema(spark, data_dir), LAST_QUARTER)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per line for each category.

    Cheaper products sell more units in general, so only within-product price variation is used. An
    elasticity of -0.5 means that a 10% discount sells about 5% more units.
    """
    return demand.price_elasticities(get_current_star_schema(spark, data_dir))


def promotion_uplift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each promotion's incremental sales, net of seasonality and cannibalization.

    Most promoted sales would also have occurred without the promotion. Returns one row per promotion,
    with a standard error for assessing significance and totals for the lines that could not be measured.
    """
    return promotions.promotion_uplift(get_current_star_schema(spark, data_dir))
