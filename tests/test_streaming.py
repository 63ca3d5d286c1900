"""Tests for streaming loads, including idempotency when Spark replays every micro-batch."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from mostrador.jobs import discover_jobs
from mostrador.plans.warehouse import Warehouse
from mostrador.streaming import (
    arrivals,
    batches,
    jobs,
    lines,
    purchases,
    replay,
    traffic,
)
from tests.helpers import (
    assert_same_rows,
    make_extract,
    query_duckdb,
    make_raw_purchase,
    collect_sorted_rows,
    make_session,
    to_tuples,
)

STATEMENTS = {
    "stream_purchases_dedup": "stream_purchases_dedup",
    "stream_purchase_state": "stream_purchase_state",
    "stream_customers_upsert": "stream_customers_upsert",
    "stream_late_purchase_routing": "stream_late_purchase_routing",
    "stream_unshipped_alerts": "stream_unshipped_alerts",
    "stream_hourly_traffic": "stream_hourly_traffic",
    "stream_fact_join": "stream_fact_join",
    "stream_monthly_sales": "stream_monthly_sales",
    "stream_product_keys": "streamed_products",
}


@pytest.fixture(scope="module")
def crashing_runs(spark, folders):
    """Run the jobs concurrently, failing each micro-batch once after it writes but before Spark commits it.

    Every batch also compacts earlier batches. Return a future per job with its rows and failed batch IDs.
    """
    job_state = threading.local()

    def start_failing_batches(stream, warehouse, name, write_batch, interval):
        failed_batch_ids = job_state.crashed

        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise InterruptedError("crashed after writing")

        return batches.start_batches(
            stream, warehouse, name, write_then_fail_once, interval
        )

    def replay_with_restarts(releases, start_query):
        def restart_until_complete():
            while True:
                try:
                    (query := start_query()).awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "crashed after writing" in str(error)

        replay.replay(releases, restart_until_complete)

    def run_job(name: str):
        job_state.crashed = []
        return (
            discover_jobs()[name](spark, folders["awkward"])
            .drop("producto_id")
            .toArrow(),
            job_state.crashed,
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STATEMENTS)
    ) as pool:
        for module in (purchases, lines, traffic):
            patch.setattr(module, "start_batches", start_failing_batches)
        patch.setattr(batches, "COMPACT_EVERY", 1)
        patch.setattr(jobs, "replay", replay_with_restarts)
        return {name: pool.submit(run_job, name) for name in STATEMENTS}


@pytest.mark.parametrize("name", STATEMENTS)
def test_batch_replay_is_idempotent(folders, crashing_runs, name):
    result, failed_batch_ids = crashing_runs[name].result()
    assert failed_batch_ids == list(range(replay.NUM_WAVES))
    assert_same_rows(
        to_tuples(result),
        query_duckdb(folders["awkward"], "FROM expected", expected=STATEMENTS[name]),
    )


def test_hourly_traffic_counts_late_messages_statelessly_in_any_time_zone(
    spark, tmp_path
):
    session = make_session(spark, {"spark.sql.session.timeZone": "Europe/Madrid"})
    warehouse = Warehouse.temporary(session)
    # Daylight saving time starts in Madrid on this date, so 02:00-03:00 does not exist.
    dst_gap_time = datetime(2025, 3, 30, 2, 30)
    for arrival_times in (
        [dst_gap_time, datetime(2025, 3, 30, 3, 30), datetime(2025, 4, 5, 9)],
        [dst_gap_time],
    ):
        messages_df = make_extract(
            spark,
            [
                make_raw_purchase(fecha_carga=arrival_time)
                for arrival_time in arrival_times
            ],
        ).purchases
        messages_df.write.parquet(f"{tmp_path}/feed", mode="append")
        stream_df = session.readStream.schema(messages_df.schema).parquet(
            f"{tmp_path}/feed"
        )
        (query := traffic.start_hourly_traffic(stream_df, warehouse)).awaitTermination()
    counts = collect_sorted_rows(
        traffic.get_hourly_traffic_table(warehouse).read(),
        "arrival_hour",
        "message_count",
    )
    assert counts == [(2, 2), (3, 1), (9, 1)]
    assert query.lastProgress.stateOperators == []


def test_file_ingest_reads_hidden_files_compacts_batches_and_cleans_up_scratch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "COMPACT_EVERY", 4)
    monkeypatch.setattr(lines, "FILES_PER_BATCH", 1)
    checkpoint_conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": f"{tmp_path}/shared",
    }
    warehouse = Warehouse.temporary(make_session(spark, checkpoint_conf))
    file_names = ["_Outlet.1.csv", *(f"Norte.{number}.csv" for number in range(10))]
    (folder := tmp_path / "landing" / "d" / "detalles").mkdir(parents=True)
    for name in file_names:
        (folder / name).write_text("Factura\nB-1\n")
    for _ in range(2):
        lines.start_file_ingest(f"{tmp_path}/landing", warehouse).awaitTermination()

    table = lines.get_landed_lines_table(warehouse)
    expected = sorted((name, f"d/detalles/{name}") for name in file_names)
    assert collect_sorted_rows(table.rows(), "nombre_archivo", "path") == expected
    assert sorted(int(batch_id) for (batch_id,) in table.partitions()) == [-8, -4, 8, 9]
    assert list(tmp_path.glob("shared/*/scratch-*")) == []
    spark.sql(f"DROP TABLE {table.name}")
    assert (
        collect_sorted_rows(table.create().rows(), "nombre_archivo", "path") == expected
    )


def write_landing_file(landing_dir, name: str, age_days: int) -> None:
    (folder := landing_dir / "d" / "detalles").mkdir(parents=True, exist_ok=True)
    (temp_file := folder / f"{name}.tmp").write_text("Factura\nB-1\n")
    os.utime(temp_file, (time.time() - age_days * 86_400,) * 2)
    temp_file.replace(folder / name)


def test_files_of_any_age_are_ingested_exactly_once_despite_batch_failures(
    warehouse, tmp_path, monkeypatch
):
    failed_batch_ids = []

    def start_failing_batches(stream, warehouse, name, write_batch, interval):
        def write_then_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id not in failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise InterruptedError("crashed after writing")

        return batches.start_batches(
            stream, warehouse, name, write_then_fail_once, interval
        )

    def ingest_and_list_files(file_ages: dict[str, int]) -> list[str]:
        for name, age_days in file_ages.items():
            write_landing_file(tmp_path, name, age_days)
        with pytest.raises(StreamingQueryException, match="crashed after writing"):
            lines.start_file_ingest(str(tmp_path), warehouse).awaitTermination()
        lines.start_file_ingest(str(tmp_path), warehouse).awaitTermination()
        return [
            name
            for (name,) in collect_sorted_rows(
                lines.get_landed_lines_table(warehouse).rows(), "nombre_archivo"
            )
        ]

    monkeypatch.setattr(lines, "start_batches", start_failing_batches)
    assert ingest_and_list_files({"new.csv": 1, "touched.csv": 30}) == [
        "new.csv",
        "touched.csv",
    ]
    assert ingest_and_list_files({"restored +1.csv": 400, "touched.csv": 0}) == [
        "new.csv",
        "restored +1.csv",
        "touched.csv",
    ]


def test_running_ingest_discovers_file_with_old_mtime(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(arrivals, "SECONDS_BETWEEN_SWEEPS", 1)
    write_landing_file(tmp_path, "new.csv", 0)
    query = lines.start_file_ingest(
        str(tmp_path), warehouse, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_landing_file(tmp_path, "restored.csv", 400)
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows for progress in query.recentProgress) < 2
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_sorted_rows(
        lines.get_landed_lines_table(warehouse).rows(), "nombre_archivo"
    ) == [("new.csv",), ("restored.csv",)]


def test_file_ingest_does_not_launch_one_task_per_file(spark, tmp_path):
    session = make_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
    )
    warehouse = Warehouse.temporary(session)
    tracker = spark.sparkContext.statusTracker()
    for number in range(200):
        write_landing_file(tmp_path, f"{number}.csv", 0)
    query = lines.start_file_ingest(str(tmp_path), warehouse)
    assert [active_query.id for active_query in session.streams.active] == [query.id]
    query.awaitTermination()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert 200 not in {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }
    assert stage_ids and lines.get_landed_lines_table(warehouse).rows().count() == 200


def test_customer_upsert_rewrites_only_affected_id_ranges(spark, warehouse, tmp_path):
    def upsert_and_list_files(*customer_codes: str) -> set[str]:
        messages_df = make_extract(
            spark, [make_raw_purchase(cliente_code=code) for code in customer_codes]
        ).purchases
        messages_df.write.parquet(str(tmp_path), mode="append")
        stream_df = spark.readStream.schema(messages_df.schema).parquet(str(tmp_path))
        purchases.start_customer_upsert(stream_df, warehouse).awaitTermination()
        return set(spark.table(f"{warehouse.database}.stream_clientes").inputFiles())

    assert (
        len(
            upsert_and_list_files("1-1", "100000-1", "200000-1")
            & upsert_and_list_files("2-1")
        )
        == 2
    )
    assert collect_sorted_rows(
        purchases.read_live_customers(warehouse), "cliente_id"
    ) == [(1,), (2,), (100_000,), (200_000,)]


def test_unshipped_alert_fires_after_deadline_and_is_never_retracted(
    spark, warehouse, tmp_path
):
    schema = make_extract(spark).purchases.schema
    query = purchases.start_unshipped_alerts(
        spark.readStream.schema(schema).parquet(str(tmp_path)),
        warehouse,
        interval="0 seconds",
    )

    def process_and_collect_alerts(*messages) -> list[tuple]:
        rows = [
            make_raw_purchase(
                venta_id=sale_id, estado=status, fecha_carga=datetime(2025, 6, day)
            )
            for sale_id, status, day in messages
        ]
        make_extract(spark, rows).purchases.coalesce(1).write.mode("append").parquet(
            str(tmp_path)
        )
        query.processAllAvailable()
        return collect_sorted_rows(
            purchases.get_unshipped_alerts_table(warehouse).rows()
        )

    try:
        assert process_and_collect_alerts(("1", "1", 1), ("2", "1", 1)) == []
        assert process_and_collect_alerts(("1", "2", 8), ("2", "5", 8)) == []
        assert process_and_collect_alerts((None, None, 9)) == [(1, date(2025, 6, 1), 2)]
        assert process_and_collect_alerts(
            ("1", "5", 10), ("2", "1", 10), (None, None, 30)
        ) == [(1, date(2025, 6, 1), 2)]
    finally:
        query.stop()
