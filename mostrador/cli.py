"""Command-line interface to load, maintain and report on a warehouse, or run a job on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mostrador.catalog import DATED_REPORTS, REPORTS
from mostrador.jobs import discover_jobs
from mostrador.plans import corrections, maintenance
from mostrador.plans.journal import get_run_history
from mostrador.plans.load import run_load
from mostrador.plans.request import WINDOW_MONTHS, LoadRequest
from mostrador.plans.warehouse import LAYERS, Warehouse, count_table_rows
from mostrador.quality import files, integrity
from mostrador.reports.sales import monthly_sales
from mostrador.session import build_session
from mostrador.sources.extracts import Extract
from mostrador.sources.landing import Feeds, read_folder_parts
from mostrador.star import ExtractStar, WarehouseStarSchema
from mostrador.streaming.lines import get_landed_lines_table, start_file_ingest

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_LANDING_AUDITS = {
    "files": files.file_audit,
    "headers": files.header_drift,
    "volumes": files.delivery_volumes,
}


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.database, options.warehouse, dict(options.location))


def _run_setup(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create and list the warehouse's tables and views."""
    return _get_warehouse(spark, options).create().inventory()


def _run_audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Audit the files, headers or volumes in a folder of deliveries before loading."""
    return _LANDING_AUDITS[options.subject](
        read_folder_parts(spark, options.deliveries)
    )


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load from landing files or a stored layer; report monthly sales, or row counts if stopping before gold."""
    warehouse = _get_warehouse(spark, options)
    run_load(
        warehouse,
        options.landing,
        options.mode,
        options.date,
        options.through,
        options.start,
        feeds=Feeds().with_patterns(
            **{name: getattr(options, name) for name in Feeds._fields}
        ),
        run_id=options.run_id,
        window_months=options.window_months,
        strict=options.strict,
        cut_documents=options.cut_documents,
    )
    if options.through != "gold":
        return count_table_rows([*warehouse.bronze, *warehouse.silver])
    return monthly_sales(WarehouseStarSchema(warehouse))


def _list_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the load history, including the run ids needed to resume incomplete loads."""
    return get_run_history(_get_warehouse(spark, options))


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Incrementally ingest newly landed line item files into a bronze table."""
    warehouse = _get_warehouse(spark, options).create()
    start_file_ingest(options.deliveries, warehouse, options.every).awaitTermination()
    return count_table_rows([get_landed_lines_table(warehouse)])


def _read_last_extract(warehouse: Warehouse) -> Extract:
    """Read the latest delivery from bronze. Exit if either table is empty, to avoid wiping downstream data."""
    extract = Extract(warehouse.bronze_purchases.read(), warehouse.bronze_lines.read())
    if extract.purchases.isEmpty() or extract.lines.isEmpty():
        raise SystemExit("the raw tables are empty; load a delivery first")
    return extract


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill monthly partitions of the purchase table from the latest delivery."""
    warehouse = _get_warehouse(spark, options).create()
    maintenance.backfill_purchases(
        warehouse, _read_last_extract(warehouse).purchases, options.months
    )
    return (
        warehouse.purchases.read_months(options.months)
        .groupBy("periodo")
        .count()
        .orderBy("periodo")
    )


def _run_prune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete fact rows that are missing from the latest delivery."""
    warehouse = _get_warehouse(spark, options).create()
    source_star = ExtractStar(_read_last_extract(warehouse))
    maintenance.prune_fact(warehouse, source_star.purchases, source_star.lines)
    return monthly_sales(WarehouseStarSchema(warehouse))


def _run_resync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Resync all months with the latest delivery, preserving product ids."""
    warehouse = _get_warehouse(spark, options).create()
    maintenance.resync(warehouse, _read_last_extract(warehouse))
    return monthly_sales(WarehouseStarSchema(warehouse))


def _merge_products(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge misspelled products into their canonical spelling and list the removed duplicates."""
    return corrections.merge_duplicate_products(_get_warehouse(spark, options).create())


def _erase_customers(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Permanently erase customers from all layers if their last order is before the cutoff date."""
    erased_counts = corrections.erase_inactive_customers(
        _get_warehouse(spark, options).create(), options.cutoff
    )
    return spark.createDataFrame(
        list(erased_counts.items()), "table_name string, erased_rows bigint"
    )


def _check_keys(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the null, duplicate and orphaned values of every key."""
    return integrity.check_key_integrity(_get_warehouse(spark, options).create())


def _list_quarantined(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the line ids quarantined during loads."""
    return integrity.summarize_quarantined_lines(
        _get_warehouse(spark, options).create()
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the fact table and its dimensions as one denormalized dataset for dashboards."""
    exported = maintenance.export_star(
        _get_warehouse(spark, options).create(), options.folder
    )
    return exported.groupBy("periodo").count().orderBy("periodo")


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report or a model on the warehouse tables."""
    star = WarehouseStarSchema(_get_warehouse(spark, options).create())
    if options.name in REPORTS:
        return REPORTS[options.name](star)
    return DATED_REPORTS[options.name](star, options.date)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job end to end on a data folder."""
    return discover_jobs()[options.name](spark, options.data_dir)


def _describe_jobs(name: str | None) -> str:
    descriptions = {
        job_name: inspect.getdoc(job) for job_name, job in discover_jobs().items()
    }
    if name:
        return descriptions[name]
    return "\n".join(
        f"{job_name:32} {text.splitlines()[0]}"
        for job_name, text in descriptions.items()
    )


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_location(text: str) -> tuple[str, str]:
    name, folder = text.split("=", 1)
    return name, folder


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mostrador")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, requires_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", help="a new folder for the result as Parquet; else it is shown"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to show"
        )
        if requires_warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="the folder that holds the tables"
            )
            subparser.add_argument(
                "--database",
                default="mostrador",
                help="their schema, or catalog.schema",
            )
            subparser.add_argument(
                "--location",
                type=_parse_location,
                action="append",
                default=[],
                help="LAYER=FOLDER or TABLE=FOLDER",
            )
        return subparser

    add_command("setup", _run_setup)
    audit_parser = add_command("audit", _run_audit, requires_warehouse=False)
    audit_parser.add_argument("subject", choices=_LANDING_AUDITS)
    audit_parser.add_argument(
        "deliveries", help="a folder with one subfolder per delivery"
    )
    load_parser = add_command("load", _run_load)
    load_parser.add_argument(
        "landing", nargs="?", help="the delivery's folder; only bronze needs it"
    )
    load_parser.add_argument(
        "--from",
        dest="start",
        choices=LAYERS,
        default="bronze",
        help="the first layer to load",
    )
    for name, feed in Feeds()._asdict().items():
        load_parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=feed.pattern,
            help="its files; %(default)s by default",
        )
    load_parser.add_argument("--mode", help="Historico, or Incremental by default")
    load_parser.add_argument(
        "--date",
        default=date.today().isoformat(),
        help="the load date; today by default",
    )
    load_parser.add_argument("--window-months", type=int, default=WINDOW_MONTHS)
    load_parser.add_argument(
        "--run-id", help="give the id of a stopped run to resume it"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed value"
    )
    load_parser.add_argument(
        "--through", choices=LAYERS, default="gold", help="the last layer to load"
    )
    load_parser.add_argument(
        "--cut-documents",
        action="store_true",
        help="store eight characters of each document",
    )
    add_command("runs", _list_runs)
    watch_parser = add_command("watch", _run_watch)
    watch_parser.add_argument(
        "deliveries", help="a folder with one subfolder per delivery"
    )
    watch_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    add_command("backfill", _run_backfill).add_argument(
        "months", nargs="+", type=_parse_month, metavar="YYYY-MM"
    )
    add_command("prune", _run_prune)
    add_command("resync", _run_resync)
    add_command("merge-products", _merge_products)
    add_command("erase", _erase_customers).add_argument(
        "cutoff", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("check", _check_keys)
    add_command("quarantine", _list_quarantined)
    add_command("export", _run_export).add_argument("folder")
    report_parser = add_command("report", _run_report)
    report_parser.add_argument("name", choices=sorted(REPORTS | DATED_REPORTS))
    report_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="today by default"
    )
    job_parser = add_command("job", _run_job, requires_warehouse=False)
    job_parser.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    job_parser.add_argument("data_dir")
    jobs_parser = subparsers.add_parser(
        "jobs", help="List the jobs that run on a data folder, or describe one."
    )
    jobs_parser.add_argument(
        "name", nargs="?", choices=sorted(discover_jobs()), metavar="NAME"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        print(_describe_jobs(options.name))
        return
    if options.command == "load":
        try:
            LoadRequest.parse(options.mode, options.date, options.window_months)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mostrador").setLevel(logging.INFO)
    result = options.run(build_session(), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
