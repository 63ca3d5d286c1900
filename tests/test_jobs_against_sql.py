"""Compare every job that has a SQL equivalent against DuckDB on the provided, edge-case and empty datasets."""

import pytest

from mostrador.jobs import discover_jobs
from mostrador.reports.sales import year_on_year_bridge
from mostrador.star import ExtractStar
from mostrador.statements import STATEMENT_NAMES, statement
from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    make_extract,
    query_duckdb,
    make_raw_line,
    make_raw_purchase,
    collect_sorted_rows,
    to_tuples,
)

JOBS = discover_jobs()

# Maps each job that assigns surrogate product IDs to the SQL statement covering its other columns.
STATEMENTS_WITHOUT_IDS = {
    "silver_products_full": "product_catalog",
    "silver_products_upsert": "merged_products",
    "silver_lines_full": "named_lines",
    "silver_lines_upsert": "merged_lines",
    "gold_fact_full": "named_fact",
    "gold_fact_incremental": "merged_fact",
    "stream_product_keys": "streamed_products",
}


def parametrize_jobs(job_names, *folder_names):
    cases = [
        pytest.param(JOBS[name], folder, id=f"{name}-{folder}")
        for folder in folder_names
        for name in job_names
    ]
    return pytest.mark.parametrize(("job", "folder"), cases)


def assert_matches(result, folder: str, statement_name: str) -> None:
    expected = connect_duckdb(folder).sql(statement(statement_name)).to_arrow_table()
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(to_tuples(result), to_tuples(expected))


@parametrize_jobs(sorted(STATEMENT_NAMES & JOBS.keys()), "given", "awkward")
def test_job_matches_reference_sql(job, folder, result, folders):
    assert_matches(result, folders[folder], job.__name__)


@parametrize_jobs(STATEMENTS_WITHOUT_IDS, "given", "awkward")
def test_job_matches_reference_sql_and_assigns_valid_surrogate_keys(
    job, folder, result, folders
):
    assert_matches(
        result.drop_columns("producto_id"),
        folders[folder],
        STATEMENTS_WITHOUT_IDS[job.__name__],
    )
    id_name_pairs = set(to_tuples(result, ["producto_id", "producto"]))
    product_ids = {product_id for product_id, _ in id_name_pairs}
    assert all(product_id > 0 for product_id in product_ids)
    assert len(product_ids) == len(id_name_pairs)
    if "prior_id" not in result.column_names:
        assert len({name for _, name in id_name_pairs}) == len(id_name_pairs)
        return
    [(max_existing_id,)] = query_duckdb(
        folders[folder], "SELECT max(producto_id) FROM productos_dim"
    )
    for product_id, prior_id in to_tuples(result, ["producto_id", "prior_id"]):
        assert (
            product_id > max_existing_id if prior_id is None else product_id == prior_id
        )


@parametrize_jobs(JOBS, "empty")
def test_job_handles_empty_tables(job, folder, result, folders):
    if job.__name__ in ("bronze_column_profile", "bronze_refresh"):
        assert set(result["row_count"].to_pylist()) == {0}
    elif job.__name__ in STATEMENT_NAMES:
        assert_matches(result, folders[folder], job.__name__)
    else:
        assert result.num_rows == 0


def test_year_on_year_bridge_includes_new_and_discontinued_categories(spark):
    purchases = [
        make_raw_purchase(factura=year, fecha_orden=f"{year}-03-01")
        for year in ("2024", "2025")
    ]
    lines = [
        make_raw_line(
            factura=year,
            producto=name,
            categoria=name,
            unidades="1",
            precio_unitario="5",
        )
        for year, name in [
            ("2024", "GONE"),
            ("2024", "KEPT"),
            ("2025", "KEPT"),
            ("2025", "NEW"),
        ]
    ]
    bridge_df = year_on_year_bridge(ExtractStar(make_extract(spark, purchases, lines)))
    actual = collect_sorted_rows(
        bridge_df,
        "categoria",
        "prior_sales",
        "total_sales",
        "gained_effect",
        "dropped_effect",
    )
    assert actual == [("GONE", 5, 0, 0, -5), ("KEPT", 5, 5, 0, 0), ("NEW", 0, 5, 5, 0)]
