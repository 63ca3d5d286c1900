"""Tests that reports on a loaded warehouse match their reference SQL run on the raw extract."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from mostrador.catalog import DATED_REPORTS, REPORTS
from mostrador.plans.load import LoadRun
from mostrador.plans.warehouse import Warehouse
from mostrador.sources.extracts import EXTRACT_DATE, DataFolder
from mostrador.star import WarehouseStarSchema
from mostrador.statements import STATEMENT_NAMES
from tests.helpers import assert_same_rows, query_duckdb, to_tuples

EXACT_REPORTS = sorted(STATEMENT_NAMES & (REPORTS | DATED_REPORTS).keys())


@pytest.fixture(scope="module")
def stored_results(spark, folders):
    warehouse = Warehouse.temporary(spark)
    LoadRun(warehouse, "Historico").run(DataFolder(spark, folders["awkward"]).current())
    star = WarehouseStarSchema(warehouse)

    def run_report(name: str):
        report_df = (
            REPORTS[name](star)
            if name in REPORTS
            else DATED_REPORTS[name](star, EXTRACT_DATE)
        )
        return report_df.toArrow()

    with ThreadPoolExecutor(max_workers=8) as pool:
        return {name: pool.submit(run_report, name) for name in EXACT_REPORTS}


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_warehouse_report_matches_reference_sql(name, stored_results, folders):
    expected = query_duckdb(folders["awkward"], "FROM report", report=name)
    assert_same_rows(to_tuples(stored_results[name].result()), expected)
