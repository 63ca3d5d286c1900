"""Tests for product deduplication and customer erasure in warehouse tables. All customer data is synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mostrador.plans import corrections, jobs
from mostrador.plans.load import run_layer, run_load
from mostrador.schemas import UPDATED_AT
from mostrador.sources.tables import Table
from tests.helpers import (
    assert_same_rows,
    parametrize_job,
    make_extract,
    query_duckdb,
    make_raw_line,
    make_raw_purchase,
    collect_sorted_rows,
    to_tuples,
)
from tests.test_matching import expected_name_clusters

CUTOFF = date(2023, 7, 1)
PURCHASES = [
    make_raw_purchase(
        factura=invoice,
        cliente_code=code,
        nombres=name,
        apellidos=name,
        fecha_orden=order_date,
    )
    for invoice, code, name, order_date in [
        ("A", "4242-77770001", "Olvidada", "2023-06-30"),
        ("B", "4242-77770001", "Olvidada", None),
        ("C", "2-2", "Vuelve", "2022-01-01"),
        ("D", "2-2", "Vuelve", "2023-07-01"),
        ("E", "3-3", "Sinfecha", None),
        ("F", "x", "Sinid", "2022-01-01"),
    ]
]
LINES = [
    make_raw_line(
        detalle_id=f"{line_id}",
        factura=invoice,
        producto=product,
        unidades="1",
        precio_unitario="2",
    )
    for line_id, (invoice, product) in enumerate(
        zip("ABCDE", ["Taza", "Tasa", "Taza", "Mesa", "Taza"], strict=True)
    )
]


@pytest.fixture
def loaded(spark, warehouse):
    extract = make_extract(spark, PURCHASES, LINES)
    warehouse.bronze_purchases.overwrite_with_schema(extract.purchases)
    warehouse.bronze_lines.overwrite_with_schema(extract.lines)
    run_load(warehouse, None, "Historico", start="silver")
    return warehouse


def everything(warehouse):
    return [collect_sorted_rows(table.read()) for table in warehouse.tables]


def interrupt_at_table(monkeypatch, table):
    original_overwrite = Table.overwrite

    def overwrite_or_interrupt(self, df):
        if self.name == table.name:
            monkeypatch.undo()
            raise InterruptedError
        original_overwrite(self, df)

    monkeypatch.setattr(Table, "overwrite", overwrite_or_interrupt)
    return pytest.raises(InterruptedError)


@parametrize_job(jobs.product_duplicates_merge, "given", "awkward")
def test_merge_remaps_every_line_to_canonical_product(job, folder, result, folders):
    line_counts = query_duckdb(
        folders[folder],
        "SELECT producto, count(*) FROM lines GROUP BY ALL",
        lines="named_lines",
    )
    fact_rows = query_duckdb(
        folders[folder], "SELECT producto, subtotal FROM fact", fact="named_fact"
    )
    canonical_names = {
        name: canonical
        for name, _, canonical, _ in expected_name_clusters(dict(line_counts))
    }
    expected = {
        canonical: [canonical, -1, 0, 0, None] for canonical in canonical_names.values()
    }
    for name, line_count in line_counts:
        expected[canonical_names[name]][1] += 1
        expected[canonical_names[name]][2] += line_count
    for name, subtotal in fact_rows:
        row = expected[canonical_names[name]]
        row[3:] = row[3] + 1, (
            row[4] if subtotal is None else round((row[4] or 0) + subtotal, 6)
        )
    assert_same_rows(
        [row[:4] for row in to_tuples(result)],
        [tuple(row[:4]) for row in expected.values()],
    )
    expected_sales = {name: row[4] for name, row in expected.items()}
    assert dict(to_tuples(result, ["producto", "total_sales"])) == pytest.approx(
        expected_sales, abs=0.00501
    )


def test_interrupted_merge_resumes_and_updates_timestamps_only_on_remapped_rows(
    loaded, monkeypatch
):
    timestamps_before = [
        set(collect_sorted_rows(table.read(), "detalle_id", UPDATED_AT))
        for table in (loaded.lines, loaded.fact)
    ]
    canonical_products = collect_sorted_rows(
        loaded.products.read().filter("producto != 'Tasa'")
    )
    with interrupt_at_table(monkeypatch, loaded.products):
        corrections.merge_duplicate_products(loaded)
    assert collect_sorted_rows(
        corrections.merge_duplicate_products(loaded), "producto", "usual_name"
    ) == [("Tasa", "Taza")]
    assert collect_sorted_rows(loaded.products.read()) == canonical_products
    for table, timestamps in zip(
        (loaded.lines, loaded.fact), timestamps_before, strict=True
    ):
        assert [
            line_id
            for line_id, _ in set(
                collect_sorted_rows(table.read(), "detalle_id", UPDATED_AT)
            )
            - timestamps
        ] == [1]
        assert set(collect_sorted_rows(table.read(), "producto_id")) == {
            row[:1] for row in canonical_products
        }

    snapshot = everything(loaded)
    assert (
        corrections.merge_duplicate_products(loaded).isEmpty()
        and everything(loaded) == snapshot
    )


def test_erased_customer_is_purged_from_all_files_and_not_restored_by_reload(
    loaded, monkeypatch
):
    def find_files_with_pii():
        files = Path(loaded.root.removeprefix("file:")).rglob("*.parquet")
        pii_values = {4242, "4242-77770001", "77770001", "Olvidada"}
        return [
            file
            for file in files
            if any(map(pii_values.intersection, to_tuples(pq.ParquetFile(file).read())))
        ]

    sales_before = collect_sorted_rows(
        loaded.fact.read(), "periodo", "factura", "subtotal"
    )
    assert find_files_with_pii()
    with interrupt_at_table(monkeypatch, loaded.bronze_purchases):
        corrections.erase_inactive_customers(loaded, CUTOFF)
    assert corrections.erase_inactive_customers(loaded, CUTOFF)["bronze_compras"] == 2
    assert (
        find_files_with_pii() == []
        and collect_sorted_rows(loaded.fact.read(), "periodo", "factura", "subtotal")
        == sales_before
    )

    snapshot = everything(loaded)
    assert (
        set(corrections.erase_inactive_customers(loaded, CUTOFF).values()) == {0}
        and everything(loaded) == snapshot
    )
    run_layer(loaded, "silver", "Historico")
    assert collect_sorted_rows(loaded.dim_customers(), "cliente_id") == [(2,), (3,)]
