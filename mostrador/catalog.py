"""Registry of the reports and models that require only a star schema, keyed by job name."""

from mostrador.models import categories, demand, promotions, recommendations
from mostrador.models import customers as customer_models
from mostrador.models import shipping as shipping_models
from mostrador.reports import baskets, customers, estimates, products, sales, shipping

REPORTS = {
    "monthly_sales_report": sales.monthly_sales,
    "channel_monthly_sales": sales.channel_sales,
    "category_sales_rollup": sales.category_rollup,
    "department_payment_cube": sales.payment_cube,
    "customer_type_category_sales": sales.customer_category_sales,
    "seller_monthly_ranking": sales.seller_ranking,
    "sales_growth": sales.category_growth,
    "category_sales_bridge": sales.year_on_year_bridge,
    "daily_sales_moving_average": sales.daily_moving_averages,
    "shipping_band_shares": shipping.band_shares,
    "delivery_time_percentiles": shipping.delivery_percentiles,
    "order_status_by_month": shipping.status_by_month,
    "unshipped_backlog_daily": shipping.daily_backlog,
    "customer_cohort_retention": customers.cohort_retention,
    "customer_channel_moves": customers.channel_moves,
    "top_products_per_category": products.top_products,
    "product_abc_classes": products.abc_classes,
    "product_price_changes": products.price_changes,
    "promotion_results": products.promotion_comparison,
    "category_return_rates": products.return_rates,
    "product_pairs": baskets.product_pairs,
    "basket_frequent_itemsets": baskets.frequent_subcategory_sets,
    "approx_monthly_counts": estimates.monthly_distinct_counts,
    "approx_invoice_quantiles": estimates.invoice_quantiles,
    "invoice_audit_sample": estimates.audit_sample,
    "product_category_model": categories.predict_categories,
    "price_elasticity": demand.price_elasticities,
    "promotion_uplift_model": promotions.promotion_uplift,
}

# These also take a date: either the inclusive cutoff date or the first date to predict.
DATED_REPORTS = {
    "customer_rfm_scores": customers.rfm_scores,
    "customer_lifecycle_monthly": customers.lifecycle,
    "customer_segments": customer_models.segment_customers,
    "customer_return_model": customer_models.predict_returns,
    "slow_shipping_model": shipping_models.predict_slow_shipping,
    "product_recommendations": recommendations.recommend_products,
    "category_demand_forecast": demand.forecast_units,
}
