"""Tests for the physical plan properties that determine how well queries scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from mostrador.operators.columns import ensure_columns
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.lookup import prefilter_by_keys
from mostrador.operators.merge import split_fast_path_rows
from mostrador.plans import gold, silver
from mostrador.reports import baskets, products, sales
from mostrador.schemas import LINES_SCHEMA, PURCHASES_SCHEMA
from mostrador.sources.scratch import Scratch
from mostrador.star import get_current_star_schema
from tests.helpers import (
    physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    make_session,
)


@pytest.fixture(scope="module")
def star(spread_spark, folders):
    return get_current_star_schema(spread_spark, folders["given"])


def test_monthly_sales_prunes_columns_and_avoids_python_udfs(star):
    plan = physical_plan(sales.monthly_sales(star))
    assert set(
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    ) == {
        "factura,fecha_orden",
        "factura,producto,unidades,precio_unitario",
    }
    assert plan.count("IsNotNull(factura)") == 2
    assert not re.search("Python|Cartesian|NestedLoop|Broadcast", plan)


def test_dimensions_shuffle_once_after_partial_aggregation(star):
    for dimension_df in (
        silver.build_silver_customers(star.typed_purchases),
        silver.product_catalog(star.typed_lines),
    ):
        after_shuffle, before_shuffle = physical_plan(dimension_df).split("Exchange")
        assert "partial_" in before_shuffle
        assert "Window" not in after_shuffle


def test_top_products_applies_window_group_limit_before_final_shuffle(star):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(products.top_products(star))
    )


def test_read_months_prunes_partitions(warehouse):
    plan = physical_plan(
        warehouse.fact.read_months([date(2025, 5, 1), date(2025, 6, 1)])
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*periodo#\d+ IN \(2025-05-01,2025-06-01\)", plan
    )


def test_adaptive_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    session = make_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "64",
        },
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = session.range(60_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.hex("id")).alias("text")
    )
    counts_df = skewed_df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        totals_df = joined_df.agg(F.max("text"), F.sum("count"))
        totals_df.collect()
        return "skew=true" in physical_plan(totals_df)

    assert uses_skew_join(adaptive_skew_join(skewed_df, counts_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(counts_df, "key"))


def test_merge_fast_path_avoids_shuffle(spark):
    with Scratch(spark) as scratch:
        split_dfs = split_fast_path_rows(
            spark.range(5000), spark.range(10, 6000), ["id"], scratch
        )
        assert not any(
            "Exchange hashpartitioning" in physical_plan(df) for df in split_dfs
        )
        assert [df.count() for df in split_dfs] == [5990, 10, 0]


@pytest.mark.parametrize("key", ["id", "format_string('B-%09d', id)"])
def test_prefilter_scan_and_output_sizes_do_not_grow_with_history(spark, tmp_path, key):
    def count_scanned_and_output_rows(size: int) -> tuple[int, int]:
        spark.range(size, numPartitions=size // 5000).selectExpr(
            f"{key} AS key"
        ).write.parquet(f"{tmp_path}/{size}")
        batch_df = (
            spark.range(size - 900, size, 3)
            .union(spark.range(7, 8))
            .selectExpr(f"{key} AS key")
        )
        filtered_df = prefilter_by_keys(
            spark.read.parquet(f"{tmp_path}/{size}"), batch_df, "key"
        )
        output_rows = filtered_df.collect()
        assert set(batch_df.collect()) <= set(output_rows)
        return count_scanned_rows(filtered_df), len(output_rows)

    assert count_scanned_and_output_rows(20_000) == pytest.approx(
        count_scanned_and_output_rows(200_000), rel=0.05
    )


def test_partial_fact_shuffle_size_does_not_grow_with_history(spread_spark):
    def measure_shuffled_rows(build_fact, num_invoices: int) -> float:
        def make_invoice_df(ids_df, schema):
            return ensure_columns(
                ids_df.selectExpr(
                    f"format_string('B-%09d', id % {num_invoices}) AS factura"
                ),
                schema,
            )

        recent_purchases_df = make_invoice_df(
            spread_spark.range(0, num_invoices, num_invoices // 500), PURCHASES_SCHEMA
        )
        fact_df = build_fact(
            recent_purchases_df,
            make_invoice_df(spread_spark.range(3 * num_invoices), LINES_SCHEMA),
        )
        assert len(fact_df.collect()) == 1500
        return count_shuffled_rows(fact_df)

    assert measure_shuffled_rows(gold.partial_fact, 50_000) == pytest.approx(
        measure_shuffled_rows(gold.partial_fact, 5000), rel=0.05
    )
    assert measure_shuffled_rows(gold.gold_fact, 50_000) > 150_000


def test_payment_cube_expands_rows_once_per_branch(star):
    plan = physical_plan(sales.payment_cube(star))
    assert [branch.count("Expand") for branch in plan.split("FileScan")[:-1]] == [
        1,
        1,
        1,
    ]


def test_product_pairs_uses_only_numeric_ids_of_frequent_products(star, monkeypatch):
    def check_basket_items(basket_items_df, min_baskets):
        assert dict(basket_items_df.dtypes)["item"] == "bigint"
        assert (
            basket_items_df.groupBy("item").count().agg(F.min("count")).first()[0]
            == min_baskets
        )
        raise InterruptedError

    monkeypatch.setattr(baskets, "frequent_pairs", check_basket_items)
    with pytest.raises(InterruptedError):
        baskets.product_pairs(star)
