"""Test loads of two small synthetic extracts against hand-computed results."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mostrador.plans import gold, maintenance, silver
from mostrador.plans.journal import RunJournal
from mostrador.plans.load import LoadRun
from mostrador.plans.request import LoadRequest
from mostrador.plans.warehouse import Warehouse
from mostrador.quality.values import MalformedValueError, validate_types
from mostrador.schemas import UPDATED_AT
from mostrador.sources.tables import MonthlyTable
from tests.helpers import (
    make_extract,
    make_raw_line,
    make_raw_purchase,
    collect_sorted_rows,
)

MARCH, APRIL, JUNE = (date(2025, month, 1) for month in (3, 4, 6))

# One line item per sale: (sale ID, order date, customer ID, status, line ID, product, units, unit price).
PREVIOUS_ROWS = [
    (1, "2025-03-31", 10, 1, "101", "Mouse", 2, 10),
    (2, "2025-04-01", 11, 1, "102", "Mouse", 1, 10),
    (3, "2025-05-15", 20, 1, "103", "Desk", 1, 100),
]
CURRENT_ROWS = [
    (1, "2025-03-31", 10, 5, "101", "Mouse", 3, 10),
    (3, "2025-06-02", 20, 1, "103", "Desk", 2, 100),
    (4, "2025-06-30", 30, 1, "104", "Lamp", 1, 25.5),
    (5, "2025-02-10", 40, 1, "105", "Lamp", 2, 25.5),
    (6, "2025-06-10", 30, 1, None, "Lamp", 1, 1),
    (7, "2025-06-11", 30, 1, "107", "Lamp", 1, 7),
    (8, "2025-06-12", 30, 1, "107", "Desk", 1, 8),
]


def sales(spark, rows):
    purchases = [
        make_raw_purchase(
            venta_id=f"{sale_id}",
            factura=f"F{sale_id}",
            fecha_orden=order_date,
            cliente_code=f"{customer_id}-1",
            estado=f"{status}",
        )
        for sale_id, order_date, customer_id, status, *_ in rows
    ]
    lines = [
        make_raw_line(
            detalle_id=line_id,
            factura=f"f{sale_id}",
            producto=product,
            unidades=f"{units}",
            precio_unitario=f"{price}",
        )
        for sale_id, _, _, _, line_id, product, units, price in rows
    ]
    return make_extract(spark, purchases, lines)


def make_fully_loaded_warehouse(spark) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    LoadRun(warehouse, "Historico").run(sales(spark, PREVIOUS_ROWS))
    return warehouse


def snapshot_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    tables = (*warehouse.silver, warehouse.fact)
    return {
        table.short_name: collect_sorted_rows(table.read().drop(UPDATED_AT))
        for table in tables
    }


@pytest.fixture(scope="module")
def merged(spark) -> Warehouse:
    warehouse = make_fully_loaded_warehouse(spark)
    LoadRun(warehouse, " INCREMENTAL ", "2025-06-30", run_id="june").run(
        sales(spark, CURRENT_ROWS)
    )
    return warehouse


def test_overwrites_only_purchases_in_load_window(merged):
    assert collect_sorted_rows(merged.purchases.read(), "venta_id", "estado") == [
        (n, 1) for n in (1, 3, 4, 6, 7, 8)
    ]


def test_upserts_customers_and_lines_regardless_of_date(merged):
    assert collect_sorted_rows(merged.dim_customers(), "cliente_id") == [
        (10,),
        (11,),
        (20,),
        (30,),
        (40,),
    ]
    expected_subtotals = [
        (101, 30),
        (102, 10),
        (103, 200),
        (104, 25.5),
        (105, 51),
        (None, 1),
    ]
    assert (
        collect_sorted_rows(merged.lines.read(), "detalle_id", "subtotal")
        == expected_subtotals
    )


def test_preserves_existing_product_ids(merged):
    product_ids = dict(
        collect_sorted_rows(merged.dim_products(), "producto", "producto_id")
    )
    assert product_ids["Lamp"] == 3
    assert (
        collect_sorted_rows(merged.fact.read_months([MARCH, APRIL]), "producto_id")
        == [(product_ids["Mouse"],)] * 2
    )


def test_fact_merge_moves_rows_between_partitions_but_ignores_deletes_and_out_of_window_changes(
    merged,
):
    report = [tuple(row) for row in gold.monthly_sales(merged.fact.read()).collect()]
    assert report == [(MARCH, 1, 20), (APRIL, 1, 10), (JUNE, 3, 226.5)]


def test_quarantines_lines_with_duplicate_ids(merged):
    quarantined_df = merged.quarantine(merged.lines).read()
    assert collect_sorted_rows(quarantined_df, "detalle_id", "factura", "run_id") == [
        (107, "F7", "june"),
        (107, "F8", "june"),
    ]


def test_only_upserted_rows_get_run_timestamp(merged):
    (run_timestamp,) = max(collect_sorted_rows(merged.products.read(), UPDATED_AT))
    unchanged_keys = {
        merged.purchases.short_name: ("venta_id", [1]),
        merged.customers.short_name: ("cliente_id", [11]),
        merged.products.short_name: ("producto", []),
        merged.lines.short_name: ("detalle_id", [102]),
        merged.fact.short_name: ("detalle_id", [101, 102]),
    }
    for table in (*merged.silver, merged.fact):
        key_column, expected = unchanged_keys[table.short_name]
        assert [
            key
            for key, updated_at in collect_sorted_rows(
                table.read(), key_column, UPDATED_AT
            )
            if updated_at != run_timestamp
        ] == expected


def test_resume_after_failure_at_each_step_matches_uninterrupted_run(
    spark, merged, monkeypatch
):
    warehouse = make_fully_loaded_warehouse(spark)
    original_mark_done = RunJournal.mark_done
    failed_steps = set()

    def fail_on_first_attempt(journal, step):
        if step not in failed_steps:
            failed_steps.add(step)
            raise InterruptedError(step)
        original_mark_done(journal, step)

    monkeypatch.setattr(RunJournal, "mark_done", fail_on_first_attempt)
    while len(failed_steps) < len(snapshot_tables(merged)):
        with pytest.raises(InterruptedError):
            LoadRun(warehouse, "Incremental", "2025-06-30", run_id="june").run(
                sales(spark, CURRENT_ROWS)
            )
    LoadRun(warehouse, "Incremental", "2025-06-30", run_id="june").run(
        sales(spark, CURRENT_ROWS)
    )
    assert snapshot_tables(warehouse) == snapshot_tables(merged)
    assert warehouse.quarantine(warehouse.lines).read().count() == 2


def test_resume_after_failure_to_clear_partition_does_not_duplicate_moved_row(
    spark, merged, monkeypatch
):
    warehouse = make_fully_loaded_warehouse(spark)
    current_extract = sales(spark, CURRENT_ROWS)
    make_june_run = partial(
        LoadRun, warehouse, "Incremental", "2025-06-30", run_id="june"
    )
    make_june_run().run(current_extract, stop_after=warehouse.lines.short_name)

    def raise_interrupted(table, month):
        raise InterruptedError(month)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "_empty", raise_interrupted)
        make_june_run().run(current_extract)
    make_june_run().run(current_extract)
    assert snapshot_tables(warehouse) == snapshot_tables(merged)


def test_rejects_resume_with_different_parameters(merged):
    with pytest.raises(ValueError, match="was started as"):
        LoadRun(merged, "Historico", "2025-06-30", run_id="june")


def test_full_load_overwrites_existing_data(spark):
    warehouse = Warehouse.temporary(spark)
    for rows in (CURRENT_ROWS, PREVIOUS_ROWS):
        LoadRun(warehouse, "Historico").run(sales(spark, rows))
    assert snapshot_tables(warehouse) == snapshot_tables(
        make_fully_loaded_warehouse(spark)
    )


def test_prune_fact_rewrites_only_affected_partitions_and_is_idempotent(spark):
    warehouse = make_fully_loaded_warehouse(spark)
    current_extract = sales(spark, CURRENT_ROWS)
    source_dfs = silver.parse_purchases(current_extract.purchases), silver.parse_lines(
        current_extract.lines
    )
    assert maintenance.prune_fact(warehouse, *source_dfs) == [APRIL]
    assert maintenance.prune_fact(warehouse, *source_dfs) == []
    assert collect_sorted_rows(warehouse.fact.read(), "detalle_id") == [(101,), (103,)]


def test_resync_matches_full_load_but_preserves_product_ids(spark):
    warehouse = make_fully_loaded_warehouse(spark)
    current_extract = sales(spark, CURRENT_ROWS)
    LoadRun(warehouse, "Incremental", "2025-06-30").run(current_extract)
    products_before = collect_sorted_rows(warehouse.dim_products())
    february = date(2025, 2, 1)
    assert sorted(maintenance.resync(warehouse, current_extract)) == [
        february,
        MARCH,
        APRIL,
        JUNE,
    ]
    assert collect_sorted_rows(gold.monthly_sales(warehouse.fact.read())) == [
        (february, 1, 51),
        (MARCH, 1, 30),
        (JUNE, 5, 241.5),
    ]
    assert collect_sorted_rows(warehouse.dim_products()) == products_before


def test_export_overwrites_only_previous_exports(spark, merged, tmp_path):
    maintenance.export_star(
        make_fully_loaded_warehouse(spark), str(tmp_path / "export")
    )
    exported_df = maintenance.export_star(merged, str(tmp_path / "export"))
    assert collect_sorted_rows(
        exported_df, "periodo", "detalle_id"
    ) == collect_sorted_rows(merged.fact.read(), "periodo", "detalle_id")
    with pytest.raises(ValueError, match="not part of an export"):
        maintenance.export_star(merged, str(tmp_path))


@pytest.mark.parametrize(
    ("mode", "load_date"),
    [
        ("Histórico", None),
        ("", None),
        ("Historico", "2025-02-30"),
        (None, "30/06/2025"),
        (None, ""),
    ],
)
def test_rejects_invalid_parameters_before_writing(spark, tmp_path, mode, load_date):
    with pytest.raises(ValueError):
        LoadRun(Warehouse(spark, "never_made", str(tmp_path)), mode, load_date)
    assert not list(tmp_path.iterdir())
    assert not spark.catalog.databaseExists("never_made")


def test_load_window_is_configurable():
    assert LoadRequest.parse(None, " 2025-6-1 ", 4).months == [
        MARCH,
        APRIL,
        date(2025, 5, 1),
        JUNE,
    ]


def test_strict_load_fails_on_malformed_value(spark, warehouse):
    raw_df = make_extract(spark, [make_raw_purchase(venta_id="V1")]).purchases
    with pytest.raises(PySparkException, match="malformed venta_id: V1"):
        LoadRun(warehouse, "Historico", strict=True).store_purchases(raw_df)
    assert warehouse.purchases.read().isEmpty()


@pytest.mark.parametrize(
    ("cut", "stored"), [(False, ("RUC20", "20123456789")), (True, ("DNI", "20123456"))]
)
def test_tax_ids_are_truncated_only_when_requested(spark, warehouse, cut, stored):
    raw_df = make_extract(
        spark, [make_raw_purchase(cliente_code="7-20123456789")]
    ).purchases
    LoadRun(warehouse, "Historico", cut_documents=cut).store_customers(raw_df)
    assert collect_sorted_rows(
        warehouse.dim_customers(), "tipo_documento", "num_documento"
    ) == [stored]


def test_line_load_ignores_unexpected_columns(spark, warehouse):
    raw_df = sales(spark, PREVIOUS_ROWS[:1]).lines.withColumns(
        {"producto_id": F.lit("X9"), "nota.interna": F.lit("")}
    )
    for mode in ("Historico", "Incremental"):
        load = LoadRun(warehouse, mode)
        load.store_products(raw_df)
        load.store_lines(raw_df)
        assert collect_sorted_rows(
            warehouse.lines.read(), "detalle_id", "producto_id"
        ) == [(101, 1)]


def test_validation_quarantines_invalid_rows_or_fails_in_strict_mode(spark, tmp_path):
    raw_df = make_extract(
        spark,
        lines=[
            make_raw_line(detalle_id="1"),
            make_raw_line(detalle_id="2.0", unidades="dos"),
        ],
    ).lines
    tables = {"lines": (raw_df, silver.LINE_TYPE_RULES)}
    with pytest.raises(MalformedValueError, match="2.0"):
        validate_types(tables, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    validate_types(tables, str(tmp_path))
    output_df = spark.read.parquet(f"{tmp_path}/lines")
    assert collect_sorted_rows(
        output_df, "detalle_id", "outcome", "failing_fields.field_name"
    ) == [
        ("1", "passed", []),
        ("2.0", "quarantined", ["detalle_id", "unidades"]),
    ]
