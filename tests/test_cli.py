"""End-to-end CLI tests, from landing files to reports. All file contents are synthetic."""

import os
import time
from datetime import date
from itertools import count

import pytest

from mostrador.catalog import DATED_REPORTS, REPORTS
from mostrador.cli import main
from mostrador.jobs import discover_jobs
from tests.helpers import collect_sorted_rows

DATABASE = "from_command_line"
DELIVERY = {
    "compras/Presencial.csv": "VentaID;Factura;FechaOrden;ClienteCode\n1;b-1;2025-05-02;7-123\n",
    "compras/Online.json": '[{"VentaID": 2, "Factura": "B-2", "FechaOrden": "2025-06-03"}]',
    "detalles/Norte.csv": (
        "DetalleID|Factura|Categoria|Producto|Unidades|PrecioUnitario\n"
        "1|B-1|hogar|Taza|2|5.50\n2|B-2|hogar|Taza|4|5\n3|B-2|hogar|Taza|-1|5\n4|B-9|hogar|Taza|1|5\n"
    ),
}
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


def write_delivery(folder, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner for one warehouse. Each command starts with an empty catalog, like a new application."""
    output_paths = (f"{tmp_path}/output-{i}" for i in count())

    def run_command(*args: str):
        output_path = next(output_paths)
        main(
            [
                *args,
                "--warehouse",
                f"{tmp_path}/warehouse",
                "--database",
                DATABASE,
                "--output",
                output_path,
            ]
        )
        for table in spark.catalog.listTables(DATABASE):
            spark.sql(
                f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {DATABASE}.{table.name}"
            )
        return spark.read.parquet(output_path)

    return run_command


def test_load_check_report_and_resync_end_to_end(run, tmp_path):
    landing_dir = write_delivery(tmp_path / "landing", DELIVERY)
    assert collect_sorted_rows(run("load", landing_dir, "--mode", "historico")) == [
        (MAY, 1, 11),
        (JUNE, 1, 15),
    ]
    orphan_counts_df = run("check").filter("orphan_rows > 0")
    assert collect_sorted_rows(
        orphan_counts_df, "table_name", "key_name", "orphan_rows"
    ) == [("silver_detalles", "factura", 1)]
    assert collect_sorted_rows(run("report", "category_return_rates")) == [
        ("HOGAR", MAY, 2, 0, 0, 0),
        ("HOGAR", JUNE, 4, 1, 5, 0.25),
    ]
    assert collect_sorted_rows(run("resync")) == [(MAY, 1, 11), (JUNE, 1, 15)]


def test_layers_can_run_as_separate_tasks_of_one_run(run, tmp_path):
    load_args = [
        "load",
        write_delivery(tmp_path / "landing", DELIVERY),
        "--date",
        "2025-06-30",
        "--run-id",
        "june",
    ]
    for layer, silver_line_count, table_count in (("bronze", 0, 2), ("silver", 4, 6)):
        row_counts = dict(collect_sorted_rows(run(*load_args, "--through", layer)))
        assert (row_counts["bronze_detalles"], row_counts["silver_detalles"]) == (
            4,
            silver_line_count,
        )
        [run_record] = run("runs").collect()
        assert (run_record.run_id, run_record.mode, len(run_record.tables)) == (
            "june",
            "incremental",
            table_count,
        )
        assert run_record.is_finished is False
    assert collect_sorted_rows(run(*load_args)) == [(MAY, 1, 11), (JUNE, 1, 15)]
    assert collect_sorted_rows(run("runs"), "load_date", "is_finished") == [
        (date(2025, 6, 30), True)
    ]


def test_watch_ingests_each_file_exactly_once_across_restarts(run, tmp_path):
    for delivery_date, cumulative_count in (
        ("2025-05-15", 4),
        ("2025-06-30", 8),
        ("2025-06-30", 8),
    ):
        write_delivery(tmp_path / "landing" / delivery_date, DELIVERY)
        assert collect_sorted_rows(
            run("watch", f"{tmp_path}/landing"), "row_count"
        ) == [(cumulative_count,)]


def test_watch_ingests_late_file_with_old_modification_time(run, tmp_path):
    write_delivery(tmp_path / "landing" / "2025-06-30", DELIVERY)
    run("watch", f"{tmp_path}/landing")
    restored_dir = write_delivery(tmp_path / "landing" / "2025-05-15", DELIVERY)
    year_ago = time.time() - 365 * 24 * 3600
    os.utime(f"{restored_dir}/detalles/Norte.csv", (year_ago, year_ago))
    assert collect_sorted_rows(run("watch", f"{tmp_path}/landing"), "row_count") == [
        (8,)
    ]


def test_deliveries_can_be_audited_before_loading(spark, tmp_path):
    write_delivery(tmp_path / "landing" / "2025-05-15", DELIVERY)
    write_delivery(
        tmp_path / "landing" / "2025-06-30",
        DELIVERY | {"detalles/Norte.csv": "DetalleID\n1\n"},
    )
    write_delivery(tmp_path / "landing", {"2025-06-01.txt": "not a delivery"})
    main(["audit", "volumes", f"{tmp_path}/landing", "--output", f"{tmp_path}/audit"])
    verdicts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/audit"), "source", "verdict"
    )
    assert verdicts == [("Norte", "shrunk"), ("Online", "ok"), ("Presencial", "ok")]


def test_invalid_load_mode_exits_with_usage_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path), "--warehouse", str(tmp_path), "--mode", "weekly"])
    assert "unknown load mode" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_jobs_command_lists_all_jobs_including_reports(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    assert (REPORTS | DATED_REPORTS).keys() <= discover_jobs().keys()


def test_jobs_command_describes_named_job(capsys):
    main(["jobs", "monthly_sales_report"])
    assert len(capsys.readouterr().out.splitlines()) > 2
