"""Helpers for building test inputs and comparing results."""

import io
import math
import re
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from mostrador.schemas import LINE_TEXT_SCHEMA, PURCHASE_TEXT_SCHEMA
from mostrador.sources.extracts import RAW_LINES_SCHEMA, RAW_PURCHASES_SCHEMA, Extract
from mostrador.sources.tables import to_ddl
from mostrador.statements import statement

LOAD_TIMESTAMP = datetime(2025, 6, 30, 23, 59)


def make_raw_purchase(**overrides) -> dict:
    return (
        dict.fromkeys(PURCHASE_TEXT_SCHEMA)
        | {"tipo_compra": "Online", "fecha_carga": LOAD_TIMESTAMP}
        | overrides
    )


def make_raw_line(**overrides) -> dict:
    return (
        dict.fromkeys(LINE_TEXT_SCHEMA)
        | {"nombre_archivo": "Norte.csv", "fecha_carga": LOAD_TIMESTAMP}
        | overrides
    )


def make_df(spark, rows, schema):
    """Create a JVM-backed DataFrame, so that evaluating it starts no Python workers."""
    struct_type = spark.createDataFrame([], schema).schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return (
        spark.createDataFrame(pa.table(columns), struct_type)
        if records
        else spark.createDataFrame([], struct_type)
    )


def make_extract(spark, purchases=(), lines=()) -> Extract:
    return Extract(
        make_df(spark, purchases, to_ddl(RAW_PURCHASES_SCHEMA)),
        make_df(spark, lines, to_ddl(RAW_LINES_SCHEMA)),
    )


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 4) if isinstance(value, float) else value)
        for value in row
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def to_tuples(table: pa.Table, columns=None) -> list[tuple]:
    return list(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        )
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            if isinstance(actual_value, float) and isinstance(expected_value, float):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert actual_value == expected_value, (actual_row, expected_row)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def query_duckdb(data_dir: str, sql: str, **ctes: str) -> list[tuple]:
    """Run ``sql`` in DuckDB. Each keyword argument maps a CTE alias to the name of a library statement."""
    cte_sql = ", ".join(
        f"{alias} AS ({statement(name)})" for alias, name in ctes.items()
    )
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {cte_sql} {sql}" if cte_sql else sql)
        .fetchall()
    )


def parametrize_job(job, *folder_names: str):
    """Parametrize a test to run ``job`` on each folder; the ``result`` fixture provides the output."""
    return pytest.mark.parametrize(
        ("job", "folder"), [pytest.param(job, name, id=name) for name in folder_names]
    )


def make_session(spark, settings: dict[str, str]):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def physical_plan(df) -> str:
    """Return the current physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df) -> int:
    """Return the number of rows read by the leftmost file scan of a collected DataFrame."""
    node = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return node.collectLeaves().head().metrics().apply("numOutputRows").value()


def count_shuffled_rows(df) -> float:
    """Sum the rows written by a collected DataFrame's shuffles, each to three significant digits."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_output.getvalue()
            ),
        )
    )
