"""Test single-layer loads and warehouses with custom names, sources and locations."""

import uuid

import pytest

from mostrador.plans.load import run_layer, run_load
from mostrador.plans.warehouse import Warehouse
from mostrador.sources.landing import Feeds
from tests.helpers import collect_sorted_rows

# Synthetic files for one delivery.
FILES = {
    "landing/tiendas/caja1.csv": "Factura;FechaOrden;ClienteCode\nA;2025-06-01;1-1\n",
    "landing/tiendas/otro.csv": "Factura\nIGNORED\n",
    "landing/web/pedidos.json": '[{"Factura": "B", "FechaOrden": "2024-01-01", "ClienteCode": "2-2"}]',
    "elsewhere/Norte.txt": "DetalleID|Factura|Producto\n1|A|Taza\n2|B|Mesa\n3|B|Taza\n",
}


def test_layers_load_independently_with_custom_sources_and_locations(spark, tmp_path):
    for path, content in FILES.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(content)
    feeds = Feeds().with_patterns(
        in_person="tiendas/caja*",
        online="web/*.json",
        lines=f"{tmp_path}/elsewhere/*.txt",
    )
    locations = {"silver": "typed", "gold_fact_compras": f"{tmp_path}/mart"}
    warehouse = Warehouse(
        spark, f"spark_catalog.test_{uuid.uuid4().hex}", f"{tmp_path}/dw", locations
    )

    def get_row_counts():
        return [table.read().count() for table in warehouse.tables]

    run_load(warehouse, f"{tmp_path}/landing", through="bronze", feeds=feeds)
    assert get_row_counts() == [2, 3, 0, 0, 0, 0, 0]
    run_layer(warehouse, "silver", "Historico")
    assert (
        get_row_counts() == [2, 3, 2, 2, 2, 3, 0]
        and warehouse.dim_products().count() == 2
    )
    upstream_snapshot = [
        collect_sorted_rows(table.read()) for table in warehouse.tables[:-1]
    ]
    run_layer(warehouse, "gold", "Incremental", "2025-06-30")
    assert collect_sorted_rows(warehouse.fact.read(), "detalle_id") == [(1,)]
    assert [
        collect_sorted_rows(table.read()) for table in warehouse.tables[:-1]
    ] == upstream_snapshot

    table_locations = dict(
        collect_sorted_rows(warehouse.layout(), "table_name", "location")
    )
    assert (table_locations["bronze_compras"], table_locations["silver_clientes"]) == (
        "bronze_compras",
        "typed/clientes",
    )
    assert list(tmp_path.glob("mart/periodo=2025-06-01/*.parquet"))
    assert list(tmp_path.glob("dw/typed/detalles/*/*.parquet"))


@pytest.mark.parametrize(
    "arguments",
    [
        ("platinum",),
        ("bronze",),
        ("silver", "weekly"),
        ("gold", "Historico", "2025-02-30"),
    ],
)
def test_rejects_invalid_layer_mode_or_date_before_writing(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        run_layer(Warehouse(spark, "never_made", str(tmp_path)), *arguments)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "locations", [{"silvr": "x"}, {"bronze": "same", "silver": "same"}]
)
def test_rejects_unknown_and_overlapping_locations(spark, tmp_path, locations):
    with pytest.raises(ValueError):
        Warehouse(spark, "never_made", str(tmp_path), locations)
