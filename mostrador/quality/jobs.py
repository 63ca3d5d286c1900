"""Data quality jobs, each of which runs an audit on a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions.months import trailing_months
from mostrador.operators.columns import union_by_name
from mostrador.plans import gold, silver
from mostrador.plans.jobs import (
    merge_into_fact,
    build_incremental_warehouse,
    build_fact_warehouse,
)
from mostrador.plans.request import WINDOW_MONTHS
from mostrador.quality import changes, files, integrity, keys, values
from mostrador.schemas import FACT_WITH_PRODUCT_NAME_SCHEMA
from mostrador.sources.extracts import EXTRACT_DATE, DataFolder
from mostrador.sources.landing import split_archive_files
from mostrador.sources.scratch import new_scratch_path
from mostrador.star import get_current_star_schema


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header layouts of the landing CSV files and how each differs from the expected schema.

    The readers accept any layout, so a column that a store stops sending would only show up as nulls.
    Returns one row per delivery, feed and layout, with the number of files that use it.
    """
    return files.header_drift(
        split_archive_files(DataFolder(spark, data_dir).landing_archive())
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcome and malformed record counts of every landing file.

    Ingestion silently skips unrecognized and truncated files and pads short records. Returns one row
    per file, marked ``loaded``, ``empty``, ``unreadable`` or ``ignored``.
    """
    return files.file_audit(
        split_archive_files(DataFolder(spark, data_dir).landing_archive())
    )


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the channels and stores that sent no records, or fewer than in the previous delivery.

    A load assumes its delivery is complete and overwrites whole months with it, so run this first.
    Returns one row per source and delivery after the first, with both counts and a ``verdict``.
    """
    return files.delivery_volumes(
        split_archive_files(DataFolder(spark, data_dir).landing_archive())
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string columns for nulls, blanks, padding, distinct values and length.

    The profile shows what cleaning a new source needs, and a large shift between extracts suggests the
    export has changed. Returns one row per table and column; all counts are exact.
    """
    extract = DataFolder(spark, data_dir).current()
    return union_by_name(
        *(
            values.profile_columns(raw).select(F.lit(name).alias("table_name"), "*")
            for name, raw in (
                ("compras_raw", extract.purchases),
                ("detalles_raw", extract.lines),
            )
        )
    )


def strict_type_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows with values that type conversion would silently set to null, and list those values.

    Loads parse leniently, so this report tells source owners what to fix. Valid and invalid rows are
    stored separately. Returns one row per failing field, with its raw value.
    """
    extract = DataFolder(spark, data_dir).current()
    tables = {
        "compras_raw": (extract.purchases, silver.PURCHASE_TYPE_RULES),
        "detalles_raw": (extract.lines, silver.LINE_TYPE_RULES),
    }
    quarantined_by_table = values.validate_types(
        tables, new_scratch_path(spark, "validation")
    )
    return union_by_name(
        *(
            quarantined_by_table[name].select(
                F.lit(name).alias("table_name"),
                F.col(id_column).alias("record_id"),
                "factura",
                F.inline("failing_fields"),
            )
            for name, id_column in (
                ("compras_raw", "venta_id"),
                ("detalles_raw", "detalle_id"),
            )
        )
    )


def purchase_date_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases that violate date rules, per month and channel.

    These dates are well-formed, so they parse successfully and then distort shipping times. Each rule
    has its own column, and a purchase can violate several.
    """
    return values.count_date_violations(
        get_current_star_schema(spark, data_dir).purchases, EXTRACT_DATE
    )


def line_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers relative to each product's median, such as misplaced decimal points.

    A single outlier can outweigh a product's real sales. Returns the lines priced above four times the
    median or below a quarter of it, for products with at least five priced lines.
    """
    return values.find_price_outliers(get_current_star_schema(spark, data_dir).lines)


def silver_customers_cut_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customers with document numbers truncated to eight characters, as legacy loads stored them.

    Truncation makes every tax number look like a personal document, and distinct numbers can collide.
    Returns one row per customer, so consumers of the legacy values can see who a migration affects.
    """
    return values.cut_documents(get_current_star_schema(spark, data_dir).customers)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sale numbers, invoices and line ids that would fan out a join or break a merge.

    Returns one row per duplicated key. A single variant means exact duplicates, which are safe to
    deduplicate; multiple variants are conflicts that must be resolved at the source.
    """
    star = get_current_star_schema(spark, data_dir)
    return union_by_name(
        keys.find_duplicate_keys(star.purchases, ["venta_id", "factura"]),
        keys.find_duplicate_keys(star.lines, ["detalle_id"]),
    )


def sale_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of sale numbers that are missing from the extract.

    Point-of-sale systems number sales sequentially, so a gap means a lost file or a deleted sale, both of
    which matter to auditors. Returns one row per gap, with the adjacent order dates to narrow the search.
    Malformed numbers, such as ``V1234``, are listed separately as ``unreadable``.
    """
    return keys.find_missing_sale_numbers(
        DataFolder(spark, data_dir).current().purchases
    )


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's point-of-sale total with the sum of its lines.

    Sales figures come from lines alone, and the point-of-sale total is the only independent check on them.
    Returns one row per invoice on either side, with its first failed check or ``ok``.
    """
    star = get_current_star_schema(spark, data_dir)
    return keys.reconcile_invoices(star.typed_purchases, star.lines)


def line_loss_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw lines dropped or duplicated when building the fact table, by store and cause.

    Raw lines pass through two inner joins, both of which silently drop unmatched rows. Returns one row
    per store and outcome; the line counts add up to the extract's total.
    """
    star = get_current_star_schema(spark, data_dir)
    return keys.compute_line_losses(star.typed_lines, star.purchases)


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in more than one category.

    The dimension uses the category of a product's first line, which may be the incorrect one. Returns
    each such product with its most frequent category and whether the dimension matches it.
    """
    star = get_current_star_schema(spark, data_dir)
    return keys.find_category_conflicts(star.typed_lines, star.products)


def purchase_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the previous and current extracts by sale, and flag changes outside the load window.

    Returns one row per sale that was added, removed or changed, with the columns that differ. Flagged
    rows identify the months that need a backfill.
    """
    folder = DataFolder(spark, data_dir)
    return changes.find_changed_purchases(
        silver.build_silver_purchases(folder.previous().purchases),
        silver.build_silver_purchases(folder.current().purchases),
        trailing_months(EXTRACT_DATE, WINDOW_MONTHS),
    )


def incremental_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift per month between an incrementally loaded fact table and a full rebuild.

    Merges never apply late corrections and deletions to the fact table, so drift grows with every load.
    Returns stale rows, missing rows and both sales totals, to help decide when to resync.
    """
    folder = DataFolder(spark, data_dir)
    star = get_current_star_schema(spark, data_dir)
    warehouse = build_fact_warehouse(spark, folder.previous())
    merge_into_fact(warehouse, folder.current())
    incremental = gold.with_product_names(
        warehouse.fact.read(), warehouse.dim_products()
    )
    rebuilt = gold.gold_fact(star.purchases, star.lines, FACT_WITH_PRODUCT_NAME_SCHEMA)
    return changes.compute_fact_drift(
        incremental.select(*FACT_WITH_PRODUCT_NAME_SCHEMA), rebuilt
    )


def load_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of changes between the extracts that each load window length would cover.

    A longer window rewrites more months on every load. Returns one row per length that covers additional
    changes, to help weigh that cost against the drift.
    """
    folder = DataFolder(spark, data_dir)
    return changes.compute_window_coverage(
        silver.build_silver_purchases(folder.previous().purchases),
        silver.build_silver_purchases(folder.current().purchases),
        EXTRACT_DATE,
    )


def feed_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale's status in the live feed with its status in the extract.

    The feed drops messages, so tables maintained by streaming jobs silently become stale. Returns one row
    per order month, with counts of the sales that match, differ or appear in only one source.
    """
    folder = DataFolder(spark, data_dir)
    return changes.reconcile_feed(
        silver.build_silver_purchases(folder.feed()),
        silver.build_silver_purchases(folder.current().purchases),
    )


def warehouse_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the primary and foreign keys of the stored tables after an incremental load.

    Parquet enforces no constraints, so violations are counted after the load. Returns one row per table
    and key, with its null, duplicate and orphaned row counts.
    """
    return integrity.check_key_integrity(
        build_incremental_warehouse(spark, DataFolder(spark, data_dir))
    )


def merge_quarantine_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the line ids quarantined by an incremental load, and the columns with conflicting values.

    These lines remain stale until the source is corrected. Returns one row per table and line id for
    the source owner to resolve.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = build_fact_warehouse(spark, folder.previous())
    merge_into_fact(warehouse, folder.current())
    return integrity.summarize_quarantined_lines(warehouse).drop("run_id")
