"""Audits of a loaded warehouse: key constraints that Parquet cannot enforce, and rows quarantined by merges."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.operators.columns import union_by_name
from mostrador.plans.warehouse import Warehouse
from mostrador.schemas import UPDATED_AT
from mostrador.sources.tables import MonthlyTable, Table


class KeyRule(NamedTuple):
    """A key constraint on ``table``: whether the key must be ``unique``, and the ``parent`` table it references."""

    table: Table | MonthlyTable
    unique: bool = False
    parent: Table | MonthlyTable | None = None


def check_key_constraints(key: str, rules: Sequence[KeyRule]) -> DataFrame:
    """For each rule, count the rows whose ``key`` is null, duplicated or missing from the parent table.

    Counts are null for checks that don't apply. All tables are unioned and counted by key, so each is
    read once, and partial aggregation reduces a skewed key to one row per task before the shuffle.
    """
    tables = {
        table.short_name: table
        for rule in rules
        for table in (rule.table, rule.parent)
        if table
    }
    key_values = union_by_name(
        *(
            table.read([key]).withColumn(name, F.lit(1))
            for name, table in tables.items()
        )
    )
    key_counts = key_values.groupBy(key).agg(
        *(F.count(name).alias(name) for name in tables)
    )

    def build_rule_metrics(rule: KeyRule) -> Column:
        row_count = F.col(rule.table.short_name)
        parent_count = F.col((rule.parent or rule.table).short_name)

        def count_rows_where(condition: Column, applies: bool = True) -> Column:
            count = F.coalesce(F.sum(F.when(condition, row_count)), F.lit(0))
            return count if applies else F.lit(None).cast("bigint")

        return F.struct(
            F.lit(rule.table.short_name).alias("table_name"),
            F.lit(key).alias("key_name"),
            count_rows_where(F.lit(True)).alias("row_count"),
            count_rows_where(F.isnull(key)).alias("null_rows"),
            count_rows_where(F.isnotnull(key) & (row_count > 1), rule.unique).alias(
                "repeated_rows"
            ),
            count_rows_where(
                F.isnotnull(key) & (parent_count == 0), rule.parent is not None
            ).alias("orphan_rows"),
        )

    return key_counts.agg(
        F.array(*map(build_rule_metrics, rules)).alias("health")
    ).select(F.inline("health"))


def check_key_integrity(warehouse: Warehouse) -> DataFrame:
    """Run :func:`check_key_constraints` on every key that the loads and reports rely on."""
    (purchases, customers, products, lines), fact = warehouse.silver, warehouse.fact
    rules_by_key = {
        "cliente_id": [
            KeyRule(customers, unique=True),
            KeyRule(purchases, parent=customers),
            KeyRule(fact, parent=customers),
        ],
        "producto_id": [
            KeyRule(products, unique=True),
            KeyRule(lines, parent=products),
            KeyRule(fact, parent=products),
        ],
        "producto": [KeyRule(products, unique=True)],
        "factura": [
            KeyRule(purchases, unique=True),
            KeyRule(lines, parent=purchases),
            KeyRule(fact, parent=purchases),
        ],
        "detalle_id": [
            KeyRule(lines, unique=True),
            KeyRule(fact, unique=True, parent=lines),
        ],
    }
    return union_by_name(
        *(check_key_constraints(key, rules) for key, rules in rules_by_key.items())
    )


def summarize_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return one row per table, run and quarantined line id, listing the columns with conflicting values."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    summaries = []
    for table in (warehouse.lines, warehouse.fact):
        columns = sorted(set(table.schema) - {"detalle_id", UPDATED_AT})
        summaries.append(
            warehouse.quarantine(table)
            .read()
            .groupBy(
                F.lit(table.short_name).alias("table_name"), "run_id", "detalle_id"
            )
            .agg(
                F.count("*").alias("variant_count"),
                F.concat_ws(
                    ",", *(F.when(has_conflict(name), name) for name in columns)
                ).alias("differing_columns"),
            )
        )
    return union_by_name(*summaries)
