"""Report job entry points. Each runs against the current extract in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from mostrador.operators.columns import union_by_name
from mostrador.plans import silver
from mostrador.reports import baskets, customers, estimates, products, sales, shipping
from mostrador.sources.extracts import EXTRACT_DATE, DataFolder
from mostrador.sources.scratch import materialize
from mostrador.star import get_current_star_schema


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoice count and total sales per month.

    These totals are used to sign off a load. All statuses are included, returns are netted, and amounts
    are rounded only after summing. Undated purchases are grouped in a separate row, sorted first.
    """
    return sales.monthly_sales(get_current_star_schema(spark, data_dir))


def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invoices, units and sales per month and store, deriving the store from the source file name.

    The persisted tables have no store column, so this report has to read the raw lines. File version
    and sequence numbers are ignored when identifying the store.
    """
    return sales.aggregate_store_sales(get_current_star_schema(spark, data_dir))


def channel_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare in-store and online sales by month.

    Returns invoices, customers, sales, average ticket and monthly share for each channel, to
    distinguish growth in customer count from growth in basket size.
    """
    return sales.channel_sales(get_current_star_schema(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by year, category and subcategory, with subtotals and a grand total.

    Invoice counts are non-additive because an invoice can span categories, so each level is computed
    from the fact table. ``depth`` ranges from 0 for the grand total to 3 for a subcategory.
    """
    return sales.category_rollup(get_current_star_schema(spark, data_dir))


def department_payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a dashboard cube over department, payment method and channel.

    Distinct invoice and customer counts are non-additive, so all eight grouping sets are computed
    exactly. ``rolled_up`` distinguishes a rolled-up dimension from a null value.
    """
    return sales.payment_cube(get_current_star_schema(spark, data_dir))


def customer_type_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by customer type and category.

    Customers are grouped by their current type and document type, even for historical sales. Sales with
    no customer get their own group, so the totals reconcile with the fact table.
    """
    return sales.customer_category_sales(get_current_star_schema(spark, data_dir))


def seller_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers within each department and month, alongside their previous month's rank.

    Feeds the regional leaderboards. Sales without a named seller are excluded, ties share a rank, and
    the previous rank is null if the seller had no sales in the previous month.
    """
    return sales.seller_ranking(get_current_star_schema(spark, data_dir))


def sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year sales growth per category.

    The yearly ratio removes seasonality and the monthly one shows trend changes early. A ratio is null
    when the baseline month has no sales. The running total resets each January.
    """
    return sales.category_growth(get_current_star_schema(spark, data_dir))


def category_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year sales change into volume, price and assortment effects.

    A growth rate alone doesn't separate higher volume, price increases and new products. Returns one
    row per category and month, with four effects that sum to the total change.
    """
    return sales.year_on_year_bridge(get_current_star_schema(spark, data_dir))


def daily_sales_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily sales series with moving averages for each department.

    Days without sales are zero-filled to avoid inflating the averages of low-activity regions. The 7-
    and 28-day windows smooth out weekly seasonality.
    """
    return sales.daily_moving_averages(get_current_star_schema(spark, data_dir))


def shipping_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of shipping lead times per month and department.

    Used to track shipping service levels. Only shipped purchases with both dates are included. Returns
    one row per band, with its share and mean lead time in days.
    """
    return shipping.band_shares(get_current_star_schema(spark, data_dir))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery time percentiles per department and channel.

    Delivery commitments depend on the tail of the distribution, which a mean hides. Deliveries dated
    before their order are excluded. Percentiles are observed values, with no interpolation.
    """
    return shipping.delivery_percentiles(get_current_star_schema(spark, data_dir))


def order_status_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by status for each month and channel.

    Open purchases in old months indicate stuck orders or updates that were never loaded. Null and
    unknown codes share one column, so each row's status counts sum to its total purchases.
    """
    return shipping.status_by_month(get_current_star_schema(spark, data_dir))


def unshipped_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the backlog of unshipped purchases in each department.

    A growing backlog reveals capacity shortages before delivery times do. Cancelled purchases are
    excluded. Returns one row per day on which the backlog changes.
    """
    return shipping.daily_backlog(get_current_star_schema(spark, data_dir))


def status_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment, packing, shipping and cancellation lead times from the change feed.

    Extracts hold only the latest status, so the feed is needed to identify the bottleneck.
    Returns one row per month, channel and status transition.
    """
    return shipping.compute_transition_durations(
        silver.parse_purchases(DataFolder(spark, data_dir).feed())
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Used for campaign targeting. Each score is the customer's quintile as of the extract date, with 5
    the best; ties get the same score.
    """
    return customers.rfm_scores(get_current_star_schema(spark, data_dir), EXTRACT_DATE)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for customer cohorts defined by month of first purchase.

    Comparing cohorts at the same age reveals retention trends that totals hide while the business grows.
    Returns one row per cohort and month with active customers.
    """
    return customers.cohort_retention(get_current_star_schema(spark, data_dir))


def customer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained, reactivated and lapsed customers.

    A stable customer count can hide high churn. The counts reconcile as
    active = previous month's active + new + reactivated - lapsed.
    """
    return customers.lifecycle(get_current_star_schema(spark, data_dir), EXTRACT_DATE)


def customer_channel_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count channel transitions between each customer's consecutive purchases.

    Shows whether customers are migrating from stores to the online channel. Returns one row per month
    and channel pair, including same-channel pairs, with the mean days between the two orders.
    """
    return customers.channel_moves(get_current_star_schema(spark, data_dir))


def customer_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history of each customer's type as SCD Type 2 versions.

    The dimension keeps only the latest type, but every purchase records the type at order time. A version
    is valid from its first order date (inclusive) to that of the next version (exclusive).
    """
    return customers.build_customer_type_history(
        get_current_star_schema(spark, data_dir)
    )


def customer_type_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each year's sales the SCD Type 1 dimension reassigns to another customer type.

    Overwriting a customer's type changes reports retroactively. Returns one row per year, type at
    purchase and current type, to assess whether tracking history would be worthwhile.
    """
    return customers.compute_customer_type_restatement(
        get_current_star_schema(spark, data_dir)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten best-selling products of each category in each month.

    Used for inventory and shelf space planning. Products are ranked by sales with name as the
    tiebreaker, so the result is deterministic.
    """
    return products.top_products(get_current_star_schema(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of sales.

    Class A covers the first 80% of sales and needs the tightest inventory control; B covers the next 15%.
    Products whose sales are fully offset by returns are excluded.
    """
    return products.abc_classes(get_current_star_schema(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer list prices from sales, and report every change.

    The source has no price list, so the monthly mode of non-promotional prices is used as a proxy.
    Returns one row per product and month whose price differs from the last known price.
    """
    return products.price_changes(get_current_star_schema(spark, data_dir))


def promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices and quantities under each promotion with those of regular sales.

    Returns one row per promotion, with discount depth and the change in units per line as ratios.
    These comparisons are descriptive; ``promotion_uplift_model`` estimates the effect.
    """
    return products.promotion_comparison(get_current_star_schema(spark, data_dir))


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly return rates for each category.

    Other reports net returns against sales, which can hide a category's quality problems. Returns
    units sold, units returned, refunds and the return rate per category and month.
    """
    return products.return_rates(get_current_star_schema(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with confidence and lift.

    Used for bundling and shelf placement. A pair must co-occur on at least three invoices, and a lift
    above 1 means that it occurs more often than expected by chance.
    """
    return baskets.product_pairs(get_current_star_schema(spark, data_dir))


def basket_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent subcategory itemsets across invoices.

    Product-level data is too sparse for larger itemsets, but subcategories reveal typical baskets.
    An itemset must occur on at least five invoices and have at least 0.1% support.
    """
    return baskets.frequent_subcategory_sets(get_current_star_schema(spark, data_dir))


def approx_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoices, customers and products per month.

    Three exact distinct counts would each shuffle their values. HLL sketches avoid that with an error of
    about 1%, which is acceptable for an overview.
    """
    return estimates.monthly_distinct_counts(get_current_star_schema(spark, data_dir))


def approx_window_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a customer sketch per department and month, and estimate rolling distinct counts.

    Distinct counts are not additive across months, but sketches can be merged. Returns customer counts
    for the trailing three months and to date, without rescanning purchases.
    """
    return estimates.window_customers(
        materialize(
            estimates.build_customer_sketches(get_current_star_schema(spark, data_dir))
        )
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of invoice amounts per month and channel.

    A few wholesale invoices heavily skew the average ticket. Each estimate is an observed invoice
    amount, close in rank to the exact quantile.
    """
    return estimates.invoice_quantiles(get_current_star_schema(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and customers that account for roughly 1% or more of all rows.

    Hot keys, such as the walk-in customer, skew joins and distort per-customer averages. Top-k sketches
    find them in a single pass without counting every key.
    """
    star = get_current_star_schema(spark, data_dir)
    return union_by_name(
        estimates.find_heavy_hitters(star.lines, "producto"),
        estimates.find_heavy_hitters(star.purchases, "cliente_id"),
    )


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of whole invoices, stratified by month and channel.

    One in fifty invoices is sampled, rounded up so that low-volume months are covered. Invoices within
    a stratum are equally likely to be selected, and reruns return the same sample.
    """
    return estimates.audit_sample(get_current_star_schema(spark, data_dir))
