"""Performance regression tests: loads and audits must avoid unnecessary work per line item."""

import re
from datetime import date

import pytest

from mostrador.operators.columns import ensure_columns
from mostrador.plans.gold import partial_fact
from mostrador.plans.load import LoadRun
from mostrador.plans.maintenance import resync
from mostrador.quality.integrity import check_key_integrity
from mostrador.schemas import LINES_SCHEMA, PURCHASES_SCHEMA
from mostrador.sources.extracts import Extract
from mostrador.sources.scratch import Scratch, materialize
from tests.helpers import (
    make_extract,
    physical_plan,
    make_raw_line,
    make_raw_purchase,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def delivery(spark) -> Extract:
    line_values = [
        ("10", "Mesa", "late"),
        ("9", " Mesa ", " first"),
        (None, "Mesa", "a"),
        ("x", "Silla", "only"),
    ]
    lines = [
        make_raw_line(
            detalle_id=line_id,
            factura="B-1",
            producto=product,
            categoria=category,
            unidades="2",
            precio_unitario="1.5",
        )
        for line_id, product, category in line_values
    ]
    raw_extract = make_extract(
        spark,
        [
            make_raw_purchase(
                factura="B-1", fecha_orden="2025-06-01", cliente_code="2-1"
            )
        ],
        lines,
    )
    return Extract(materialize(raw_extract.purchases), materialize(raw_extract.lines))


@pytest.fixture
def kept(monkeypatch) -> list:
    """Capture the intermediate DataFrames materialized by `Scratch.keep`."""
    materialized_dfs, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialized_dfs.append(df) or original_keep(scratch, df),
    )
    return materialized_dfs


def test_products_are_deduplicated_without_sorting_lines(warehouse, delivery, kept):
    LoadRun(warehouse, "Historico", "2025-06-30").store_products(delivery.lines)
    assert collect_sorted_rows(warehouse.products.read(), "producto", "categoria") == [
        ("Mesa", "FIRST"),
        ("Silla", "ONLY"),
    ]
    assert not re.search("Sort", physical_plan(kept[0]).rpartition("Exchange")[2])


def test_key_integrity_check_scans_each_key_column_once(warehouse):
    audit_df = check_key_integrity(warehouse)
    assert physical_plan(audit_df).count("FileScan") == audit_df.count() == 12


def test_resync_does_not_materialize_copy_of_fact_table(warehouse, delivery, kept):
    LoadRun(warehouse, "Historico", "2025-06-30").store_products(delivery.lines)
    assert resync(warehouse, delivery) == [date(2025, 6, 1)]
    assert warehouse.fact.read().count() == 4
    assert not any({"venta_id", "detalle_id"} <= set(df.columns) for df in kept)


def test_partial_fact_limits_invoice_range_predicates(spark):
    invoices_df = spark.range(20).selectExpr(
        "format_string('B-%09d', id * 1000) AS factura"
    )
    fact_df = partial_fact(
        *(
            materialize(ensure_columns(invoices_df, schema))
            for schema in (PURCHASES_SCHEMA, LINES_SCHEMA)
        )
    )
    assert 1 <= len(set(re.findall(r">= (B-\d{9})", physical_plan(fact_df)))) <= 4
    assert fact_df.count() == 20


def test_merge_selects_exception_rows_before_parsing_prices(warehouse, delivery, kept):
    load = LoadRun(warehouse, "Incremental", "2025-06-30")
    load.store_products(delivery.lines)
    load.store_lines(delivery.lines)
    assert collect_sorted_rows(warehouse.lines.read(), "detalle_id", "subtotal") == [
        (9, 3),
        (10, 3),
        (None, 3),
        (None, 3),
    ]
    (exceptions_plan,) = [
        plan for plan in map(physical_plan, kept) if "trim(precio_unitario" in plan
    ]
    assert (
        "LeftOuter" in exceptions_plan
        and "trim(precio_unitario" not in exceptions_plan.partition("LeftOuter")[2]
    )
