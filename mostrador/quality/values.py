"""Value-level quality checks: column profiles, malformed values, inconsistent dates and price outliers."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions import quoted, retail
from mostrador.functions.months import date_literal
from mostrador.operators.columns import TypedField, drop_null_keys
from mostrador.operators.joins import adaptive_skew_join
from mostrador.operators.ordering import value_positions

PASSED, QUARANTINED = "passed", "quarantined"


class MalformedValueError(ValueError):
    """Raised when strict validation finds a value that would be parsed as null."""


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the null, blank, padded and distinct values of every string column in a single pass."""
    string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
    unpivoted = raw_df.unpivot(
        [], list(map(quoted, string_columns)), "column_name", "value"
    ).withColumn("rows", F.lit(1))
    # Add a zero-count placeholder per column so an empty table's columns still appear in the profile.
    placeholders = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)), F.lit(None).cast("string"), F.lit(0)
    )
    value_counts = (
        unpivoted.union(placeholders)
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    trimmed = F.trim("value")
    return value_counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        count_rows_where(trimmed == "").alias("blank_count"),
        count_rows_where((trimmed != "") & (trimmed != F.col("value"))).alias(
            "padded_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def flag_malformed(
    raw_df: DataFrame, typed_fields: Mapping[str, TypedField]
) -> DataFrame:
    """Add a ``failing_fields`` array with the name and raw value of each field that fails to parse."""
    failures = [
        F.when(
            field.is_malformed(),
            F.struct(
                F.lit(field.source).alias("field_name"),
                F.col(field.source).alias("raw_value"),
            ),
        )
        for field in typed_fields.values()
    ]
    return raw_df.withColumn("failing_fields", F.array_compact(F.array(*failures)))


def validate_types(
    tables: Mapping[str, tuple[DataFrame, Mapping[str, TypedField]]],
    output_dir: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Validate the field types of raw tables and quarantine the rows that fail.

    Full rows are written to ``<output_dir>/<table>/outcome=passed`` and ``outcome=quarantined`` in one
    pass; the table directories must not exist yet. Returns the persisted quarantined rows of each table.
    With ``strict``, a failure in any table raises ``MalformedValueError`` before anything is written.
    """
    flagged_tables = {
        name: flag_malformed(*table_spec) for name, table_spec in tables.items()
    }
    has_failures = F.size("failing_fields") > 0
    if strict:
        for name, df in flagged_tables.items():
            if (
                failure := df.filter(has_failures)
                .select(F.inline("failing_fields"))
                .first()
            ):
                raise MalformedValueError(
                    f"{name}.{failure.field_name} holds {failure.raw_value!r}"
                )
    quarantined_tables = {}
    for name, df in flagged_tables.items():
        df = df.withColumn(
            "outcome", F.when(has_failures, QUARANTINED).otherwise(PASSED)
        )
        df.write.parquet(f"{output_dir}/{name}", partitionBy="outcome")
        written_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{output_dir}/{name}"
        )
        quarantined_tables[name] = written_df.filter(
            F.col("outcome") == QUARANTINED
        ).drop("outcome")
    return quarantined_tables


def count_date_violations(purchases: DataFrame, load_date: date) -> DataFrame:
    """Count purchases whose dates are inconsistent with each other, their status or the load date."""
    order_date, ship_date, delivery_date = map(
        F.col, ("fecha_orden", "fecha_envio", "fecha_entrega")
    )
    is_shipped = F.col("estado") == retail.SHIPPED
    rules = {
        "shipped_before_order": ship_date < order_date,
        "delivered_before_shipping": delivery_date < ship_date,
        "shipped_without_date": is_shipped & ship_date.isNull(),
        "dated_but_unshipped": ~is_shipped & ship_date.isNotNull(),
        "after_load_date": F.greatest(order_date, ship_date, delivery_date)
        > date_literal(load_date),
    }
    return purchases.groupBy("periodo", "tipo_compra").agg(
        F.count("*").alias("purchase_count"),
        *(F.count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 4, min_lines: int = 5
) -> DataFrame:
    """Return lines priced above ``median * factor`` or below ``median / factor``, using exact product medians."""
    priced_lines = drop_null_keys(lines, ["precio_unitario"])
    median_rank = F.shiftright(F.col("group_rows") + 1, 1)
    medians = (
        value_positions(priced_lines, ["producto"], "precio_unitario")
        .filter(
            (F.col("rows_before") < median_rank)
            & (median_rank <= F.col("rows_through"))
        )
        .filter((F.col("group_rows") >= min_lines) & (F.col("precio_unitario") > 0))
        .select("producto", F.col("precio_unitario").alias("median_price"))
    )
    price = F.col("precio_unitario")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        adaptive_skew_join(priced_lines, medians, ["producto"])
        .select(
            "detalle_id",
            "factura",
            "producto",
            price,
            median,
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def cut_documents(customers: DataFrame) -> DataFrame:
    """Report which document numbers lose digits or collide when truncated to eight characters."""
    truncated = retail.pad_document("num_documento", truncate=True)
    documents = customers.select(
        "cliente_id",
        F.col("num_documento").alias("full_document"),
        truncated.alias("num_documento"),
        retail.classify_document(truncated).alias("tipo_documento"),
        (truncated != F.col("num_documento")).alias("was_cut"),
    )
    collisions = documents.groupBy("num_documento").agg(
        F.count_distinct("full_document").alias("colliding_documents")
    )
    return adaptive_skew_join(documents, collisions, ["num_documento"]).select(
        *documents.columns, "colliding_documents"
    )
