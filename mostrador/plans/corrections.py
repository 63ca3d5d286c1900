"""Data corrections outside regular loads: merging misspelled products and erasing customer PII.

Both write the table that determines their changes last, so an interrupted run can be completed by rerunning it.
"""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import date_literal
from mostrador.functions.retail import customer_id
from mostrador.matching.products import name_clusters
from mostrador.operators.columns import drop_null_keys, union_by_name
from mostrador.operators.joins import matching, anti_join, adaptive_skew_join
from mostrador.plans import silver
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import UPDATED_AT
from mostrador.session import run_in_parallel
from mostrador.sources.scratch import Scratch, materialize
from mostrador.sources.tables import MonthlyTable, PartitionedTable

_PII_FIELDS = ("cliente_code", "nombres", "apellidos")


def _apply_updates(
    df: DataFrame, changes: DataFrame, key: str, assignments: dict[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to rows whose ``key`` is in ``changes``, refreshing ``UPDATED_AT`` if present.

    ``changes`` must have unique keys.
    """
    if UPDATED_AT in df.columns:
        assignments = assignments | {UPDATED_AT: F.lit(datetime.now(UTC))}
    joined = adaptive_skew_join(
        df, changes.select(key, F.struct("*").alias("_change")), [key], "left"
    )
    is_changed = F.isnotnull("_change")
    updates = {
        name: F.when(is_changed, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined.withColumns(updates).drop("_change")


def _update_partitions(
    table: PartitionedTable,
    changes: DataFrame,
    key: str,
    assignments: dict[str, Column],
) -> int:
    """Rewrite only the month or run partitions containing a changed key. Return the updated row count."""
    (column,) = table.partition_columns
    counts = dict(
        matching(table.read([key, column]), changes, [key])
        .groupBy(column)
        .count()
        .collect()
    )
    if counts:
        is_monthly = isinstance(table, MonthlyTable)
        affected = (
            table.read_months(list(counts))
            if is_monthly
            else table.read().filter(F.col(column).isin(*counts))
        )
        table.write_partitions(_apply_updates(affected, changes, key, assignments))
    return sum(counts.values())


def merge_duplicate_products(warehouse: Warehouse) -> DataFrame:
    """Merge each cluster of spelling variants into the most frequent one, which keeps its id and category.

    Lines and fact rows are remapped to the canonical product; only remapped rows get a new timestamp.
    Return the deleted dimension rows as ``producto_id`` and ``producto``, with the canonical
    product in ``usual_id`` and ``usual_name``.
    """
    products = warehouse.products
    lines = warehouse.lines
    product_ids = drop_null_keys(
        silver.build_product_id_lookup(products.read()), ["producto"]
    )
    # Adding one row per name preserves the ranking and includes names whose lines were already remapped.
    clusters = name_clusters(
        lines.read(["producto"]).union(product_ids.select("producto"))
    )
    misspelled = clusters.filter("producto != usual_name").select(
        "producto", "usual_name"
    )
    canonical_lookup = adaptive_skew_join(
        misspelled, product_ids.toDF("usual_name", "usual_id"), ["usual_name"]
    )
    merges = materialize(
        adaptive_skew_join(
            products.read(["producto_id", "producto"]), canonical_lookup, ["producto"]
        )
    )
    if not merges.isEmpty():
        new_id = {"producto_id": F.col("_change.usual_id")}
        new_name = {"producto": F.col("_change.usual_name")}
        run_in_parallel(
            warehouse.spark,
            lambda: _update_partitions(warehouse.fact, merges, "producto_id", new_id),
            lambda: lines.overwrite(
                _apply_updates(lines.read(), merges, "producto_id", new_id | new_name)
            ),
        )
        products.overwrite(anti_join(products.read(), merges, ["producto_id"]))
    return merges


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> dict[str, int]:
    """Erase customers whose latest dated order across all layers is before ``cutoff``, retaining all sales.

    They are deleted from the dimension, and their ids, codes and names are set to null elsewhere.
    The erasure also covers the quarantine and previous table versions. Return the number of rows
    updated or deleted per table. Landing files, exports and streaming tables are not modified.
    """
    bronze = warehouse.bronze_purchases
    customers = warehouse.customers
    keys = ["cliente_id"]
    layers = (
        silver.parse_purchases(bronze.read()),
        warehouse.purchases.read(),
        warehouse.fact.read(),
    )
    orders = drop_null_keys(
        union_by_name(*(df.select(*keys, "fecha_orden") for df in layers)), keys
    )
    latest_orders = orders.groupBy(*keys).agg(F.max("fecha_orden").alias("latest"))
    with Scratch(warehouse.spark) as scratch:
        inactive = scratch.keep(
            latest_orders.filter(F.col("latest") < date_literal(cutoff)).select(*keys)
        )

        def make_anonymize_task(table: PartitionedTable) -> Callable[[], int]:
            return lambda: _update_partitions(
                table, inactive, "cliente_id", {"cliente_id": F.lit(None)}
            )

        erased_counts = {
            customers.short_name: matching(customers.read(), inactive, keys).count()
        }
        if erased_counts[customers.short_name]:
            customers.overwrite(anti_join(customers.read(), inactive, keys))

        referencing_tables = (
            warehouse.purchases,
            warehouse.fact,
            warehouse.quarantine(warehouse.fact),
        )
        counts = run_in_parallel(
            warehouse.spark, *map(make_anonymize_task, referencing_tables)
        )
        erased_counts |= {
            table.short_name: count
            for table, count in zip(referencing_tables, counts, strict=True)
        }

        raw = bronze.read().withColumn("_owner", customer_id("cliente_code"))
        inactive_ids = inactive.toDF("_owner")
        erased_counts[bronze.short_name] = matching(
            raw, inactive_ids, ["_owner"]
        ).count()
        if erased_counts[bronze.short_name]:
            null_assignments = dict.fromkeys(_PII_FIELDS, F.lit(None))
            bronze.overwrite(
                _apply_updates(raw, inactive_ids, "_owner", null_assignments).drop(
                    "_owner"
                )
            )
    bronze.forget_previous()
    customers.forget_previous()
    return erased_counts
