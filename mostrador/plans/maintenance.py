"""Maintenance tasks outside regular loads: backfills, deletes, resyncs, report refreshes and exports."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import in_months
from mostrador.operators.columns import add_audit_timestamp
from mostrador.operators.joins import anti_join, adaptive_skew_join
from mostrador.plans import gold, silver
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import MONTHLY_REPORT_SCHEMA, UPDATED_AT
from mostrador.session import run_in_parallel
from mostrador.sources.extracts import Extract
from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import Scratch
from mostrador.sources.tables import Month, Table, collect_distinct_months

EXPORT_COLUMNS = (
    "periodo",
    "factura",
    "fecha_orden",
    "tipo_compra",
    "departamento",
    "cliente_id",
    "nombre_completo",
    "tipo_documento",
    "tipo_cliente",
    "detalle_id",
    "producto",
    "categoria",
    "subcategoria",
    "unidades",
    "subtotal",
)


def backfill_purchases(
    warehouse: Warehouse, raw_purchases_df: DataFrame, months: Sequence[date]
) -> None:
    """Reload the purchases partitions for ``months``. A month missing from the extract is emptied."""
    purchases_df = silver.build_silver_purchases(raw_purchases_df).filter(
        in_months("periodo", months)
    )
    warehouse.purchases.replace_months(
        add_audit_timestamp(purchases_df, UPDATED_AT), months
    )


def prune_fact(
    warehouse: Warehouse, purchases_df: DataFrame, lines_df: DataFrame
) -> list[Month]:
    """Delete fact rows whose invoice or line id is missing from the typed ``purchases_df`` or ``lines_df``.

    Missing keys are found by reading only the key and partition columns, and only the partitions that
    contain them are rewritten. Returns the rewritten months.
    """
    fact_table = warehouse.fact
    with Scratch(warehouse.spark) as scratch:

        def find_missing_keys(key_column: str, source_df: DataFrame) -> DataFrame:
            fact_keys_df = fact_table.read([key_column, "periodo"]).filter(
                F.col(key_column).isNotNull()
            )
            return scratch.keep(
                anti_join(fact_keys_df, source_df, [key_column]).distinct()
            )

        invoices_df = find_missing_keys("factura", purchases_df)
        line_ids_df = find_missing_keys("detalle_id", lines_df)
        affected_months = collect_distinct_months(
            invoices_df.select("periodo").union(line_ids_df.select("periodo"))
        )
        if affected_months:
            remaining_df = anti_join(
                fact_table.read_months(affected_months), invoices_df, ["factura"]
            )
            fact_table.replace_months(
                anti_join(remaining_df, line_ids_df, ["detalle_id"]), affected_months
            )
    return affected_months


def resync(warehouse: Warehouse, extract: Extract) -> list[Month]:
    """Correct drift caused by incremental loads and return the fact table months that had drifted.

    Afterwards, the purchases, lines and fact tables match a full load of ``extract``. Unlike a full
    load, this preserves product ids and skips partitions that are already in sync. ``extract`` must be
    the most recently loaded extract, so that all its products exist in the dimension.
    """
    now = datetime.now(UTC)
    purchases_df = add_audit_timestamp(
        silver.build_silver_purchases(extract.purchases), UPDATED_AT, now
    )
    lines_df = silver.build_silver_lines(
        silver.parse_lines(extract.lines), warehouse.products.read()
    )
    with Scratch(warehouse.spark) as scratch:
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.purchases.sync(scratch.keep(purchases_df)),
            lambda: warehouse.lines.overwrite(
                add_audit_timestamp(lines_df, UPDATED_AT, now)
            ),
        )
    fact_df = gold.gold_fact(warehouse.purchases.read(), warehouse.lines.read())
    return warehouse.fact.sync(add_audit_timestamp(fact_df, UPDATED_AT, now))


def refresh_monthly_report(
    warehouse: Warehouse, months: Sequence[Month] | None = None
) -> Table:
    """Recompute the monthly report from the fact table for ``months``, or for all months if None.

    Fact partitions for other months are not read, and their report rows are left unchanged.
    """
    report_table = warehouse.table("gold_monthly_sales", MONTHLY_REPORT_SCHEMA).create()
    if months is None:
        report_table.overwrite(gold.monthly_totals(warehouse.fact.read()))
    else:
        unchanged_df = report_table.read().filter(~in_months("periodo", months))
        report_table.overwrite(
            unchanged_df.unionByName(
                gold.monthly_totals(warehouse.fact.read_months(months))
            )
        )
    return report_table


def export_star(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Join the fact table to both dimensions, write Parquet partitioned by month, and return the written rows.

    Overwrites any previous export in ``output_dir``. Raises ValueError if the directory contains anything else.
    """
    spark = warehouse.spark
    for name in SharedPath(spark, output_dir).names():
        if not name.startswith(("periodo=", "_SUCCESS", "_temporary")):
            raise ValueError(
                f"{output_dir} holds {name!r}, which is not part of an export"
            )
    with_products_df = adaptive_skew_join(
        warehouse.fact.read(), warehouse.dim_products(), ["producto_id"]
    )
    export_df = adaptive_skew_join(
        with_products_df, warehouse.dim_customers(), ["cliente_id"], "left"
    )
    export_df = export_df.select(*EXPORT_COLUMNS)
    writer = export_df.hint("rebalance", "periodo").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output_dir, mode="overwrite", partitionBy="periodo")
    return (
        spark.read.schema(export_df.schema).parquet(output_dir).select(*EXPORT_COLUMNS)
    )
