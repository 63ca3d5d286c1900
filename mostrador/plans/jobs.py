"""End-to-end load jobs that each run on a data folder in an isolated temporary warehouse.

Every job takes a SparkSession and a data directory, writes tables, and returns a result read from them.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador import schemas
from mostrador.functions.money import money_sum
from mostrador.functions.months import in_months
from mostrador.functions.retail import SHIPPED
from mostrador.operators.columns import project_to_schema, union_by_name
from mostrador.operators.joins import adaptive_skew_join
from mostrador.plans import bronze, corrections, gold, maintenance, silver
from mostrador.plans.load import LoadRun, run_layer, run_load
from mostrador.plans.request import FULL_MODE, INCREMENTAL, add_request_row_counts
from mostrador.plans.warehouse import Warehouse, count_table_rows
from mostrador.session import run_in_parallel
from mostrador.sources.extracts import EXTRACT_DATE, DataFolder, Extract
from mostrador.sources.landing import Feeds, unpack_delivery
from mostrador.sources.scratch import materialize, new_scratch_path
from mostrador.star import get_current_star_schema

EARLIER_DELIVERY, CURRENT_DELIVERY = 1, 2
LOAD_DATE = EXTRACT_DATE.isoformat()
ERASURE_CUTOFF = date(2023, 7, 1)


def _landing(spark: SparkSession, data_dir: str, delivery: int) -> str:
    archive_df = DataFolder(spark, data_dir).landing_archive()
    return unpack_delivery(archive_df, delivery, new_scratch_path(spark, "landing"))


def _create_full_load(spark: SparkSession) -> LoadRun:
    return LoadRun(Warehouse.temporary(spark), FULL_MODE, LOAD_DATE)


def _create_incremental_load(
    warehouse: Warehouse, run_id: str | None = None
) -> LoadRun:
    return LoadRun(warehouse, INCREMENTAL, LOAD_DATE, run_id=run_id)


def _store_products_and_lines(load: LoadRun, raw_lines_df: DataFrame) -> None:
    load.store_products(raw_lines_df)
    load.store_lines(raw_lines_df)


def _store_fact_inputs(load: LoadRun, extract: Extract) -> None:
    run_in_parallel(
        load.warehouse.spark,
        lambda: load.store_purchases(extract.purchases),
        lambda: _store_products_and_lines(load, extract.lines),
    )


def _store_bronze(warehouse: Warehouse, extract: Extract) -> None:
    purchases_table, lines_table = warehouse.bronze
    run_in_parallel(
        warehouse.spark,
        lambda: purchases_table.overwrite(
            project_to_schema(extract.purchases, purchases_table.schema)
        ),
        lambda: lines_table.overwrite(
            project_to_schema(extract.lines, lines_table.schema)
        ),
    )


def load_archived_delivery(
    warehouse: Warehouse, archive_df: DataFrame, delivery: int, feeds: Feeds = Feeds()
) -> None:
    """Unpack an archived delivery and fully reload ``warehouse`` from the files selected by ``feeds``."""
    landing = unpack_delivery(
        archive_df, delivery, new_scratch_path(warehouse.spark, "landing"), feeds
    )
    run_load(warehouse, landing, FULL_MODE, LOAD_DATE, feeds=feeds)


def build_fact_warehouse(spark: SparkSession, extract: Extract) -> Warehouse:
    """Build a temporary warehouse with the fact table and its upstream tables loaded from ``extract``."""
    load = _create_full_load(spark)
    _store_fact_inputs(load, extract)
    load.store_fact()
    return load.warehouse


def merge_into_fact(warehouse: Warehouse, extract: Extract) -> list[date | None]:
    """Incrementally load ``extract`` into the fact table and its inputs, and return the affected months."""
    load = _create_incremental_load(warehouse)
    _store_fact_inputs(load, extract)
    return load.store_fact()


def build_incremental_warehouse(
    spark: SparkSession, data_folder: DataFolder
) -> Warehouse:
    """Build a temporary warehouse, loading the previous extract in full and the current one incrementally."""
    load = _create_full_load(spark)
    load.run(data_folder.previous())
    _create_incremental_load(load.warehouse).run(data_folder.current())
    return load.warehouse


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the current delivery's files and report monthly sales.

    Use this for the initial load or a full refresh. All existing table data is overwritten, including
    product ids. Returns one row per month of the fact table, with undated purchases first.
    """
    warehouse = Warehouse.temporary(spark)
    load_archived_delivery(
        warehouse, DataFolder(spark, data_dir).landing_archive(), CURRENT_DELIVERY
    )
    return gold.monthly_sales(warehouse.fact.read())


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous delivery in full and the current one incrementally, then report monthly sales.

    This is the routine load. Customers, products and lines are upserted regardless of date, while the
    purchases and fact tables only process the last three months. Older months of the report therefore
    keep their previous values.
    """
    warehouse = Warehouse.temporary(spark)
    run_load(
        warehouse, _landing(spark, data_dir, EARLIER_DELIVERY), "Historico", LOAD_DATE
    )
    run_load(
        warehouse, _landing(spark, data_dir, CURRENT_DELIVERY), "Incremental", LOAD_DATE
    )
    return gold.monthly_sales(warehouse.fact.read())


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume an incremental load twice, then summarize each silver and gold table.

    A load writes five tables without a shared transaction, so it must recover from an interruption
    between writes. Each attempt resumes from the run id alone. Returns each table's row count, distinct
    key count and total sales, which match those of an uninterrupted run.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    load.run(data_folder.previous())
    warehouse = load.warehouse
    for stop_after in (warehouse.products.short_name, warehouse.lines.short_name, None):
        _create_incremental_load(warehouse, run_id="interrupted").run(
            data_folder.current(), stop_after
        )

    def summarize_table(table, key_column: str) -> DataFrame:
        total_sales = (
            money_sum("subtotal")
            if "subtotal" in table.schema
            else F.lit(None).cast("double")
        )
        return table.read().agg(
            F.lit(table.short_name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_column).alias("key_count"),
            total_sales.alias("total_sales"),
        )

    return union_by_name(
        summarize_table(warehouse.purchases, "factura"),
        summarize_table(warehouse.customers, "cliente_id"),
        summarize_table(warehouse.products, "producto_id"),
        summarize_table(warehouse.lines, "detalle_id"),
        summarize_table(warehouse.fact, "detalle_id"),
    )


def bronze_purchases_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current delivery's in-person CSV and online JSON purchases into one bronze table.

    Raw values are preserved so that cleaning rules can change without a new delivery. A truncated JSON
    file yields no rows. Returns one row per record, with its sales channel in ``tipo_compra``.
    """
    load = _create_full_load(spark)
    load.store_bronze_purchases(_landing(spark, data_dir, CURRENT_DELIVERY))
    return load.warehouse.bronze_purchases.read(list(schemas.PURCHASE_TEXT_SCHEMA))


def bronze_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the current delivery's line files into one bronze table, mapping columns by each file's header.

    Stores reorder, omit and add columns, so a positional read would silently misalign them. Returns one
    row per record. The source file name is retained because it is the only way to identify the store.
    """
    load = _create_full_load(spark)
    load.store_bronze_lines(_landing(spark, data_dir, CURRENT_DELIVERY))
    return load.warehouse.bronze_lines.read(list(schemas.LINE_TEXT_SCHEMA))


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both deliveries into bronze in order and count the populated values in each column.

    Bronze schemas evolve with the source files: columns missing from the latest delivery are dropped
    and new ones are added. Returns one row per table and column, which reveals fields that are new or
    no longer populated.
    """
    warehouse = Warehouse.temporary(spark)
    for delivery in (EARLIER_DELIVERY, CURRENT_DELIVERY):
        landing = _landing(spark, data_dir, delivery)
        LoadRun(warehouse, FULL_MODE, LOAD_DATE).run(
            landing, stop_after=warehouse.bronze_lines.short_name
        )
    return union_by_name(*map(bronze.column_fill, warehouse.bronze))


def silver_layer_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four silver tables from the current extract and return their row counts.

    Run this after changing the cleaning rules. Products are written first because lines reference their
    ids. The counts are a quick check for missing or duplicated input.
    """
    load = _create_full_load(spark)
    load.run(
        DataFolder(spark, data_dir).current(),
        stop_after=load.warehouse.lines.short_name,
    )
    return count_table_rows(load.warehouse.silver)


def silver_layer_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four silver tables from the previous extract to the current one and return their row counts.

    Purchases are overwritten within the three-month window. Customers, products and lines are upserted
    and never deleted, which preserves the fact table's referential integrity.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    warehouse = load.warehouse
    load.run(data_folder.previous(), stop_after=warehouse.lines.short_name)
    _create_incremental_load(warehouse).run(
        data_folder.current(), stop_after=warehouse.lines.short_name
    )
    return count_table_rows(warehouse.silver)


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the warehouse, load its bronze tables, rerun the setup and list the catalog's contents.

    Every load starts with this setup, so it must be idempotent and preserve existing data. Returns one
    row per table and view, with its columns, partitioning and size.
    """
    warehouse = Warehouse.temporary(spark)
    _store_bronze(warehouse, DataFolder(spark, data_dir).current())
    return warehouse.create().inventory()


def load_request_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate load requests and report the months and row counts that each valid one would process.

    This is a dry run for operators: each request is marked ``ok``, ``bad_mode`` or ``bad_date`` using the
    same rules as a real load, before any cluster time is spent on it.
    """
    star_schema = get_current_star_schema(spark, data_dir)
    return add_request_row_counts(
        DataFolder(spark, data_dir).load_requests(),
        star_schema.purchases,
        star_schema.lines,
    )


def silver_purchases_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver purchases table, partitioned by month.

    Each raw row produces one typed row, with days to ship and the order month added. Malformed numbers
    and dates become null, so a bad value never fails the load. Returns the stored rows.
    """
    load = _create_full_load(spark)
    load.store_purchases(DataFolder(spark, data_dir).current().purchases)
    return load.warehouse.purchases.read(list(schemas.PURCHASES_SCHEMA))


def silver_customers_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer dimension from each customer's latest purchase.

    There is no customer file: every purchase includes the customer's names, type and document number.
    Document numbers are zero-padded and classified as personal or tax ids. Returns the dimension view.
    """
    load = _create_full_load(spark)
    load.store_customers(DataFolder(spark, data_dir).current().purchases)
    return load.warehouse.dim_customers()


def silver_products_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from the lines, with new surrogate keys.

    There is no product file, so each distinct name is a product and takes its category from the line
    with the lowest id. The surrogate key lets the fact table store a number instead of a long name.
    Returns the dimension view.
    """
    load = _create_full_load(spark)
    load.store_products(DataFolder(spark, data_dir).current().lines)
    return load.warehouse.dim_products()


def silver_lines_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver lines table with typed values, subtotals and ids from the product dimension.

    A line's subtotal is units times price, and all sales figures derive from it. Lines without a
    product are dropped; duplicates and product returns are kept. Returns the stored rows.
    """
    load = _create_full_load(spark)
    _store_products_and_lines(load, DataFolder(spark, data_dir).current().lines)
    return load.warehouse.lines.read(list(schemas.LINES_SCHEMA))


def gold_fact_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the silver purchases and lines.

    Dashboards read this table instead of joining on invoice. Unmatched rows on either side are dropped,
    and an invoice with two purchase rows has its lines duplicated. Returns the stored rows with product
    names.
    """
    warehouse = build_fact_warehouse(spark, DataFolder(spark, data_dir).current())
    return gold.with_product_names(warehouse.fact.read(), warehouse.dim_products())


def silver_purchases_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the previous extract's purchases, then overwrite the last three months from the current extract.

    Recent purchases still change status while old ones rarely do, so only partitions in the window are
    rewritten. Changes outside the window are ignored. Returns the whole table.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    load.store_purchases(data_folder.previous().purchases)
    _create_incremental_load(load.warehouse).store_purchases(
        data_folder.current().purchases
    )
    return load.warehouse.purchases.read(list(schemas.PURCHASES_SCHEMA))


def silver_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current extract's customers into the dimension built from the previous extract.

    New values, including nulls, overwrite old ones and no history is kept (SCD Type 1). Customers missing
    from the source are retained because past sales reference them. Returns the dimension view.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    load.store_customers(data_folder.previous().purchases)
    _create_incremental_load(load.warehouse).store_customers(
        data_folder.current().purchases
    )
    return load.warehouse.dim_customers()


def silver_products_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current products into an existing dimension; ``prior_id`` is null for new products.

    Fact rows reference product ids, so an existing product keeps its id and only its categories are
    updated. New products get ids above the current maximum, and discontinued products are retained.
    """
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    existing_df = data_folder.product_dimension()
    warehouse.products.overwrite(
        project_to_schema(existing_df, warehouse.products.schema)
    )
    _create_incremental_load(warehouse).store_products(data_folder.current().lines)
    prior_ids_df = existing_df.select(
        "producto_id", F.col("producto_id").alias("prior_id")
    )
    merged_df = adaptive_skew_join(
        warehouse.dim_products(), prior_ids_df, ["producto_id"], "left"
    )
    return merged_df.select(
        "producto_id", "prior_id", "producto", "categoria", "subcategoria"
    )


def silver_lines_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current extract's lines into those of the previous extract, quarantining conflicts.

    The merge key is ``detalle_id``. When different rows share an id there is no reliable way to choose
    one, so all are quarantined and the existing line is left unchanged. Returns the whole table.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    _store_products_and_lines(load, data_folder.previous().lines)
    _store_products_and_lines(
        _create_incremental_load(load.warehouse), data_folder.current().lines
    )
    return load.warehouse.lines.read(list(schemas.LINES_SCHEMA))


def gold_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current extract's last three months into the fact table built from the previous extract.

    Rows are matched on line id across all partitions, so a corrected order date moves a row instead of
    duplicating it. Only partitions that gain or lose rows are rewritten. Returns the whole fact table
    with product names.
    """
    data_folder = DataFolder(spark, data_dir)
    warehouse = build_fact_warehouse(spark, data_folder.previous())
    merge_into_fact(warehouse, data_folder.current())
    return gold.with_product_names(warehouse.fact.read(), warehouse.dim_products())


def silver_purchases_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the purchases table for the extract's calendar year and count rows before and after.

    This picks up corrections older than the incremental window. A requested month that is missing from
    the extract is emptied, and other partitions are left unchanged. Returns one row per month.
    """
    data_folder = DataFolder(spark, data_dir)
    load = _create_full_load(spark)
    load.store_purchases(data_folder.previous().purchases)
    table = load.warehouse.purchases
    before_df = materialize(
        table.read().groupBy("periodo").agg(F.count("*").alias("rows_before"))
    )

    months = [date(EXTRACT_DATE.year, month, 1) for month in range(1, 13)]
    maintenance.backfill_purchases(
        load.warehouse, data_folder.current().purchases, months
    )

    backfill_months_df = spark.range(1).select(
        F.explode(F.lit(months)).alias("periodo")
    )
    after_df = table.read().select(
        "periodo",
        F.lit(1).alias("rows_after"),
        F.when(F.col("estado") == SHIPPED, 1).alias("shipped_after"),
    )
    count_cols = ("rows_before", "rows_after", "shipped_after")
    return (
        union_by_name(backfill_months_df, before_df, after_df)
        .groupBy("periodo")
        .agg(
            in_months("periodo", months).alias("is_listed"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in count_cols),
        )
    )


def gold_fact_prune_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from the previous extract, then delete rows missing from the current extract.

    Upserts never delete, so voided invoices and lines would otherwise count as sales indefinitely.
    Returns the deleted row count, remaining row count and remaining sales for each month.
    """
    warehouse = build_fact_warehouse(spark, DataFolder(spark, data_dir).previous())
    before_df = materialize(
        warehouse.fact.read().groupBy("periodo").agg(F.count("*").alias("rows_before"))
    )
    star_schema = get_current_star_schema(spark, data_dir)
    maintenance.prune_fact(warehouse, star_schema.purchases, star_schema.lines)

    remaining_df = warehouse.fact.read().select(
        "periodo", F.lit(1).alias("is_left"), "subtotal"
    )
    return (
        union_by_name(before_df, remaining_df)
        .groupBy("periodo")
        .agg(
            (F.sum("rows_before") - F.count("is_left")).alias("rows_deleted"),
            F.count("is_left").alias("rows_left"),
            money_sum("subtotal").alias("sales_left"),
        )
    )


def gold_fact_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync an incrementally loaded fact table to match a full rebuild, rewriting only drifted months.

    Unlike a full load, this preserves the product ids that consumers may have stored. Returns the
    monthly report with the rewritten months flagged.
    """
    data_folder = DataFolder(spark, data_dir)
    warehouse = build_fact_warehouse(spark, data_folder.previous())
    merge_into_fact(warehouse, data_folder.current())
    drifted_months = maintenance.resync(warehouse, data_folder.current())
    return gold.monthly_totals(warehouse.fact.read()).withColumn(
        "rewritten", in_months("periodo", drifted_months)
    )


def monthly_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly report table by recomputing only the months affected by an upsert.

    Distinct invoice counts are not additive, so each affected month is recomputed in full. Other fact
    partitions are not read. Returns the stored report with the refreshed months flagged.
    """
    data_folder = DataFolder(spark, data_dir)
    warehouse = build_fact_warehouse(spark, data_folder.previous())
    maintenance.refresh_monthly_report(warehouse)
    affected_months = merge_into_fact(warehouse, data_folder.current())
    report_table = maintenance.refresh_monthly_report(warehouse, affected_months)
    return report_table.read().withColumn(
        "refreshed", in_months("periodo", affected_months)
    )


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current extract and export its star schema as a denormalized dataset for dashboards.

    The export is for tools that cannot join. It has one row per fact row, with the current customer and
    product attributes, and is partitioned by month. Returns the exported rows.
    """
    load = _create_full_load(spark)
    load.run(DataFolder(spark, data_dir).current())
    return maintenance.export_star(load.warehouse, new_scratch_path(spark, "export"))


def layer_by_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold separately from their upstream layers and summarize the tables after each run.

    A rule change only requires reloading its own layer, without rereading source files. Runs 1 and 2
    load the previous extract in full, 3 and 4 merge the current one, and 5 rebuilds only the fact table.
    """
    data_folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    schedule = [
        (data_folder.previous(), [("silver", FULL_MODE), ("gold", FULL_MODE)]),
        (
            data_folder.current(),
            [("silver", INCREMENTAL), ("gold", INCREMENTAL), ("gold", FULL_MODE)],
        ),
    ]

    def summarize_table(table, run_number: int) -> DataFrame:
        total_sales = (
            money_sum("subtotal")
            if "subtotal" in table.schema
            else F.lit(None).cast("double")
        )
        return table.read().agg(
            F.lit(run_number).alias("run_number"),
            F.lit(table.short_name).alias("table_name"),
            F.count("*").alias("row_count"),
            total_sales.alias("total_sales"),
        )

    reports = []
    for extract, runs in schedule:
        _store_bronze(warehouse, extract)
        for layer, mode in runs:
            run_layer(warehouse, layer, mode, LOAD_DATE)
            summaries = (
                summarize_table(table, len(reports) + 1)
                for table in (*warehouse.silver, warehouse.fact)
            )
            reports.append(materialize(union_by_name(*summaries)))
    return union_by_name(*reports)


def product_duplicates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate misspelled products, remapping their lines and fact rows to the canonical product.

    A typo creates a duplicate product and splits the real product's sales. Returns each remaining
    product with its counts of merged spellings, lines and fact rows, and its total sales.
    """
    warehouse = build_fact_warehouse(spark, DataFolder(spark, data_dir).current())
    merges_df = corrections.merge_duplicate_products(warehouse)
    count_cols = ("merged_names", "line_rows", "fact_rows")
    product_refs_df = union_by_name(
        warehouse.products.read(["producto_id", "producto"]),
        merges_df.select(
            F.col("usual_id").alias("producto_id"), F.lit(1).alias("merged_names")
        ),
        warehouse.lines.read(["producto_id"]).withColumn("line_rows", F.lit(1)),
        warehouse.fact.read(["producto_id", "subtotal"]).withColumn(
            "fact_rows", F.lit(1)
        ),
    )
    return (
        product_refs_df.groupBy("producto_id")
        .agg(
            F.max("producto").alias("producto"),
            *(F.count(c).alias(c) for c in count_cols),
            gold.total_sales(),
        )
        .drop("producto_id")
    )


def customer_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers with no orders since July 2023 from every layer, keeping their sales.

    Personal data may only be retained while it is needed. It is also erased from bronze so that a rebuild
    cannot restore it. Returns each table's erased row count and its remaining row and customer counts.
    """
    warehouse = Warehouse.temporary(spark)
    _store_bronze(warehouse, DataFolder(spark, data_dir).current())
    run_load(warehouse, None, FULL_MODE, LOAD_DATE, start="silver")
    erased_counts = corrections.erase_inactive_customers(warehouse, ERASURE_CUTOFF)

    def summarize_table(table) -> DataFrame:
        df = (
            silver.parse_purchases(table.read())
            if table in warehouse.bronze
            else table.read()
        )
        return df.agg(
            F.lit(table.short_name).alias("table_name"),
            F.lit(erased_counts[table.short_name]).cast("bigint").alias("erased_rows"),
            F.count("*").alias("row_count"),
            gold.customer_count(),
        )

    tables = (
        warehouse.bronze_purchases,
        warehouse.customers,
        warehouse.purchases,
        warehouse.fact,
    )
    return union_by_name(*map(summarize_table, tables))
