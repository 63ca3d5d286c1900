"""Helpers for renaming, adding, casting and filtering on columns. None of them shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import in_months, trailing_months
from mostrador.functions.text import null_sentinels, snake_case

Schema = Mapping[str, str]
Columns = dict[str, Column]


@dataclass(frozen=True)
class TypedField:
    """Parsing rule for a string column. ``placeholders`` are sentinel values that represent null."""

    source: str
    parse: Callable[[Column], Column]
    placeholders: Sequence[str] = ()

    def value(self) -> Column:
        return self.parse(F.col(self.source))

    def is_malformed(self) -> Column:
        """Return true where a non-empty, non-placeholder value parses to null."""
        raw_value = null_sentinels(self.source, ["", *self.placeholders])
        return raw_value.isNotNull() & self.value().isNull()


def typed_columns(fields: Mapping[str, TypedField], strict: bool = False) -> Columns:
    """Return a parsed column per field. Malformed values become null, or fail the job if ``strict``."""

    def parse_field(field: TypedField) -> Column:
        if not strict:
            return field.value()
        parse_error = F.raise_error(
            F.concat(F.lit(f"malformed {field.source}: "), field.source)
        )
        return F.when(field.is_malformed(), parse_error).otherwise(field.value())

    return {name: parse_field(field) for name, field in fields.items()}


def cast_columns(
    df: DataFrame, fields: Mapping[str, TypedField], strict: bool = False
) -> DataFrame:
    """Add or replace the :func:`typed_columns` of ``fields``."""
    return df.withColumns(typed_columns(fields, strict))


def snake_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(snake_case, df.columns))


def ensure_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in schema.items()
            if name not in existing_columns
        }
    )


def project_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(
        [F.col(name).cast(data_type) for name, data_type in schema.items()]
    )


def add_audit_timestamp(
    df: DataFrame, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Add a write timestamp column. Pass ``run_time`` to use the same timestamp across a run."""
    return df.withColumn(name, F.lit(run_time) if run_time else F.current_timestamp())


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(name).isNotNull() for name in columns])


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_not_null(keys))


def filter_trailing_months(
    df: DataFrame, column: str, as_of: date, months: int
) -> DataFrame:
    """Keep rows in the trailing ``months``, including the whole month of ``as_of``; drop null dates."""
    return df.filter(in_months(column, trailing_months(as_of, months)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
