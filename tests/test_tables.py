"""Tests for table write semantics, including that rejected or failed writes leave data unchanged."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mostrador.sources import scratch
from mostrador.sources.tables import (
    SchemaMismatchError,
    UnlistedPartitionError,
    MissingCommitMarkerError,
    to_ddl,
)
from tests.helpers import make_df, collect_sorted_rows, make_session

JANUARY = date(2025, 1, 1)
MAY = date(2025, 5, 1)
JUNE = date(2025, 6, 1)
SCHEMA = {"id": "bigint", "value": "string", "periodo": "date"}
INITIAL_ROWS = [(1, "a", JANUARY), (2, "b", MAY), (3, "c", JUNE), (4, "d", None)]


def rows(spark, *values):
    return make_df(spark, values, to_ddl(SCHEMA))


@pytest.fixture
def monthly(spark, warehouse):
    table = warehouse.monthly_table("sample", SCHEMA).create()
    table.overwrite(rows(spark, *INITIAL_ROWS))
    return table


@pytest.fixture(params=["table", "monthly_table"])
def any_table(request, spark, warehouse):
    table = getattr(warehouse, request.param)("sample", SCHEMA).create()
    table.overwrite(rows(spark, *INITIAL_ROWS))
    return table


def test_overwrite_resolves_columns_by_name_and_replaces_all_rows(spark, any_table):
    any_table.overwrite(rows(spark, (9, "z", MAY)).select("periodo", "value", "id"))
    assert collect_sorted_rows(any_table.read()) == [(9, "z", MAY)]
    any_table.overwrite(rows(spark))
    assert collect_sorted_rows(any_table.read()) == []


def test_overwrite_can_read_from_target_table(any_table):
    any_table.overwrite(any_table.read().filter("id > 2"))
    assert collect_sorted_rows(any_table.read()) == INITIAL_ROWS[2:]


def test_overwrite_rejects_schema_mismatch_before_writing(spark, any_table):
    new_df = rows(spark, (9, "z", MAY))
    for mismatched_df in (
        new_df.withColumn("more", F.lit(1)),
        new_df.drop("value"),
        new_df.withColumn("id", F.lit("9")),
    ):
        with pytest.raises(SchemaMismatchError):
            any_table.overwrite(mismatched_df)
    assert collect_sorted_rows(any_table.read()) == INITIAL_ROWS


def test_failed_overwrite_preserves_existing_rows(any_table):
    failing_expr = F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("new")
    with pytest.raises(PySparkException, match="lost"):
        any_table.overwrite(any_table.read().withColumn("value", failing_expr))
    assert collect_sorted_rows(any_table.read()) == INITIAL_ROWS


def test_data_persists_after_table_is_dropped_and_recreated(spark, any_table):
    any_table.overwrite(rows(spark, *INITIAL_ROWS[1:]))
    spark.sql(f"DROP TABLE {any_table.name}")
    assert collect_sorted_rows(any_table.create().read()) == INITIAL_ROWS[1:]


def test_create_recovers_table_from_commit_marker(spark, warehouse):
    """Recreating a table restores the last commit despite a missing _SUCCESS file and a later uncommitted write."""
    session = make_session(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    )
    table = warehouse.table("sample", SCHEMA).create()
    for row_count in (4, 3, 2):
        table.overwrite(rows(session, *INITIAL_ROWS[:row_count]))
    rows(spark, (9, "unfinished", MAY)).write.parquet(
        f"{table.location}/a", mode="overwrite"
    )
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_sorted_rows(table.create().read()) == INITIAL_ROWS[:2]


def test_create_raises_when_data_has_no_commit_marker(spark, warehouse):
    table = warehouse.table("sample", SCHEMA)
    rows(spark, *INITIAL_ROWS).write.parquet(f"{table.location}/b")
    with pytest.raises(MissingCommitMarkerError):
        table.create()


def test_upsert_can_move_row_to_another_month(spark, any_table):
    any_table.upsert(
        rows(spark, (1, None, JUNE), (4, "dated", JUNE), (5, "e", JUNE)), ["id"]
    )
    assert collect_sorted_rows(any_table.read()) == [
        (1, None, JUNE),
        *INITIAL_ROWS[1:3],
        (4, "dated", JUNE),
        (5, "e", JUNE),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, monthly):
    original_files = set(
        monthly.read_months([MAY, None]).select(F.input_file_name()).collect()
    )
    assert sorted(monthly.upsert(rows(spark, (1, "moved", JUNE)), ["id"])) == [
        JANUARY,
        JUNE,
    ]
    assert (
        set(monthly.read_months([MAY, None]).select(F.input_file_name()).collect())
        == original_files
    )
    assert set(monthly.months()) == {MAY, JUNE, None}


def test_sync_rewrites_only_changed_partitions(spark, monthly):
    original_files = set(
        monthly.read_months([JANUARY]).select(F.input_file_name()).collect()
    )
    expected_rows = [INITIAL_ROWS[0], INITIAL_ROWS[2], INITIAL_ROWS[2], (4, None, None)]
    assert set(monthly.sync(rows(spark, *expected_rows))) == {MAY, JUNE, None}
    assert collect_sorted_rows(monthly.read()) == expected_rows
    assert (
        set(monthly.read_months([JANUARY]).select(F.input_file_name()).collect())
        == original_files
    )
    assert monthly.sync(rows(spark, *expected_rows)) == []


def test_replace_months_clears_listed_partitions_with_no_input_rows(spark, monthly):
    monthly.replace_months(rows(spark, (9, "z", JUNE)), [MAY, JUNE, date(2025, 7, 1)])
    assert collect_sorted_rows(monthly.read()) == [
        INITIAL_ROWS[0],
        INITIAL_ROWS[3],
        (9, "z", JUNE),
    ]


@pytest.mark.parametrize("month", [JANUARY, None])
def test_replace_months_rejects_rows_in_unlisted_partitions(spark, monthly, month):
    with pytest.raises(UnlistedPartitionError):
        monthly.replace_months(rows(spark, (8, "y", JUNE), (9, "z", month)), [JUNE])
    assert collect_sorted_rows(monthly.read()) == INITIAL_ROWS


def test_mistyped_years_can_be_stored_and_replaced(spark, monthly):
    mistyped_date = date(205, 6, 1)
    monthly.upsert(
        rows(spark, (9, "z", JUNE)).withColumn("periodo", F.expr("DATE '0205-06-01'")),
        ["id"],
    )
    assert mistyped_date in monthly.months()
    monthly.upsert(rows(spark, (9, "z", JUNE)), ["id"])
    assert collect_sorted_rows(monthly.read()) == [*INITIAL_ROWS, (9, "z", JUNE)]


def test_overwrite_with_schema_replaces_columns_and_preserves_data_on_failure(
    spark, warehouse
):
    table = warehouse.table("sample", SCHEMA).create()
    table.overwrite_with_schema(make_df(spark, [("x",)], "`other field` string"))
    assert table.read().columns == ["other field"]
    assert collect_sorted_rows(table.read()) == [("x",)]
    with pytest.raises(PySparkException, match="lost"):
        table.overwrite_with_schema(
            table.read().select(F.raise_error("lost").cast("string").alias("third"))
        )
    assert collect_sorted_rows(table.read()) == [("x",)]


def test_scratch_writes_to_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "unrelated.txt").write_text("keep")
    session = make_session(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    )
    with scratch.Scratch(session) as scratch_store:
        assert scratch_store.keep(session.range(5)).count() == 5
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "unrelated.txt"
    ]
