"""Compare two versions of a table to find changes missed by an incremental load or the live feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.money import money_sum
from mostrador.functions.months import date_literal, in_months, month_number
from mostrador.functions.retail import STATUSES
from mostrador.operators.columns import drop_null_keys, union_by_name

FEED_OUTCOMES = ["agrees", "feed_behind", "feed_ahead", "not_in_feed", "not_in_extract"]


def count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in ``left`` and ``right``, using null-safe equality."""
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        F.count_if("_is_left").alias("left"),
        F.count_if(~F.col("_is_left")).alias("right"),
    )


def find_changed_purchases(
    old: DataFrame, new: DataFrame, load_window: Sequence[date]
) -> DataFrame:
    """Return one row per sale whose typed rows differ, flagged if any is outside the ``load_window`` months."""
    in_old = F.col("left") > 0
    in_new = F.col("right") > 0
    row = F.struct(*old.columns)
    changed_sales = (
        count_row_occurrences(
            drop_null_keys(old, ["venta_id"]), drop_null_keys(new, ["venta_id"])
        )
        .groupBy("venta_id")
        .agg(
            F.bool_or(in_old != in_new).alias("differs"),
            F.count_if(in_old).alias("old_rows"),
            F.count_if(in_new).alias("new_rows"),
            F.max(F.when(in_old, row)).alias("old"),
            F.max(F.when(in_new, row)).alias("new"),
            F.min(F.when(in_old, F.col("periodo"))).alias("old_periodo"),
            F.min(F.when(in_new, F.col("periodo"))).alias("new_periodo"),
            F.bool_or(~in_months("periodo", load_window)).alias("outside_window"),
        )
        .filter("differs")
    )
    change_kind = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "removed")
        .when(F.greatest("old_rows", "new_rows") > 1, "ambiguous")
        .otherwise("changed")
    )
    changed_columns = [
        F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
        for name in sorted(old.columns)
    ]
    return changed_sales.select(
        "venta_id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        "old_periodo",
        "new_periodo",
        "outside_window",
    )


def compute_fact_drift(incremental: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Count stale and missing rows per month in the incrementally loaded fact table, relative to a full rebuild."""
    incremental_count = F.col("left")
    rebuilt_count = F.col("right")

    def sum_sales(row_count: Column) -> Column:
        return F.coalesce(money_sum(F.col("subtotal") * row_count), F.lit(0.0))

    return (
        count_row_occurrences(incremental, rebuilt)
        .groupBy("periodo")
        .agg(
            F.sum(incremental_count).alias("incremental_rows"),
            F.sum(rebuilt_count).alias("full_rows"),
            F.sum(F.greatest(incremental_count - rebuilt_count, F.lit(0))).alias(
                "stale_rows"
            ),
            F.sum(F.greatest(rebuilt_count - incremental_count, F.lit(0))).alias(
                "missing_rows"
            ),
            sum_sales(incremental_count).alias("incremental_sales"),
            sum_sales(rebuilt_count).alias("full_sales"),
        )
    )


def compute_window_coverage(
    old: DataFrame, new: DataFrame, load_date: date
) -> DataFrame:
    """Compute the share of differences between two purchase tables that each load window length covers.

    A row differs if it occurs more often on one side. The result has one row per window length that
    adds a month with differences. No window covers differences in null or future months, so those
    have a null ``window_months``.
    """
    months_back = month_number(date_literal(load_date)) - month_number("periodo")
    count_diff = F.col("right") - F.col("left")
    monthly_changes = (
        count_row_occurrences(old, new)
        .filter(count_diff != 0)
        .groupBy(F.when(months_back >= 0, months_back + 1).alias("window_months"))
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("rows_in"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("rows_out"),
        )
    )
    # Unpartitioned windows are safe here: the input has only one row per calendar month.
    window_spec = Window.orderBy(F.asc_nulls_last("window_months"))
    change_count = F.sum(F.col("rows_in") + F.col("rows_out"))
    total_changes = change_count.over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    covered_share = F.when(
        F.isnotnull("window_months"), change_count.over(window_spec) / total_changes
    )
    return monthly_changes.withColumn("covered_share", covered_share)


def reconcile_feed(messages: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare each sale's status in the feed and the extract, and count the outcomes per order month.

    Each source uses its most advanced status, with invalid statuses ranked lowest. A sale is
    assigned to its earliest month in either source.
    """
    status = F.when(F.col("estado").isin(*STATUSES), F.col("estado")).otherwise(0)
    combined = union_by_name(
        messages.select("venta_id", "periodo", status.alias("in_feed")),
        purchases.select("venta_id", "periodo", status.alias("in_extract")),
    )
    outcome = (
        F.when(F.isnull("in_feed"), "not_in_feed")
        .when(F.isnull("in_extract"), "not_in_extract")
        .when(F.col("in_feed") < F.col("in_extract"), "feed_behind")
        .when(F.col("in_feed") > F.col("in_extract"), "feed_ahead")
        .otherwise("agrees")
    )
    return (
        drop_null_keys(combined, ["venta_id"])
        .groupBy("venta_id")
        .agg(
            F.min("periodo").alias("periodo"),
            F.max("in_feed").alias("in_feed"),
            F.max("in_extract").alias("in_extract"),
        )
        .withColumn("outcome", outcome)
        .groupBy("periodo")
        .pivot("outcome", FEED_OUTCOMES)
        .count()
        .fillna(0, FEED_OUTCOMES)
    )
