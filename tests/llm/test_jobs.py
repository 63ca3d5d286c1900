import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from mostrador.llm import jobs, statements
from mostrador.sources.scratch import Scratch, materialize
from tests.helpers import physical_plan
from tests.llm import test_decontamination, test_near_dedup
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    has_same_rows,
    table,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, statements.EXACT_DUPLICATES),
        (jobs.benchmark_overlap, statements.BENCHMARK_OVERLAP),
    ],
    ids=["exact_duplicates", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.register(
            name, pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        )
    expected = connection.sql(statement)
    result_df = job(spark, str(data_root / "sf0.01"))
    assert result_df.columns == expected.columns and has_same_rows(
        result_df, expected.fetchall()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.boilerplate_lines,
        jobs.benchmark_overlap,
        jobs.secret_spans,
        jobs.exact_duplicates,
        jobs.source_mix,
    ],
)
def test_plans_stay_in_jvm_and_use_only_equi_joins(spark, data_root, monkeypatch, job):
    plans, original_keep = [], Scratch.keep

    def keep_spy(scratch, df):
        plans.append(physical_plan(df))
        return original_keep(scratch, df)

    monkeypatch.setattr(Scratch, "keep", keep_spy)
    materialize(job(spark, str(data_root / "sf0.001")))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_each_stage_consumes_previous_stage_output(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    docs = documents(
        spark, read_input_rows(data_root, "documents", "doc_id", "text", "source")
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    assert all(result.columns == docs.columns for result in results[:-1])
    high_quality, deduped, decontaminated, mixed = (
        [row[:2] for row in result.collect()] for result in results[1:-1]
    )

    labels = read_input_rows(data_root, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in dict(high_quality)) != label for doc_id, label in labels
    ) <= 0.01 * len(labels)
    assert sorted(dict(deduped)) == sorted(
        row[0]
        for row in test_near_dedup.brute_force(high_quality, 5)
        if row[0] == row[2]
    )
    contaminated_ids = {
        row.doc_id
        for row in jobs.benchmark_overlap(spark, input_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        contaminated_ids
        and set(dict(decontaminated)) == set(dict(deduped)) - contaminated_ids
    )
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) in (2, 3)
    assert has_same_rows(results[-1].select("doc_id"), [row[:1] for row in mixed])
    assert has_same_rows(
        corpus_pipeline.run(spark, input_dir), map(tuple, results[-1].collect())
    )


@pytest.mark.parametrize(
    "rows", [[], [(*row, None) for row in EDGE_CASE_ROWS]], ids=["empty", "odd"]
)
def test_pipeline_handles_empty_tables_and_edge_cases(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], doc_id=pa.int64(), quality=pa.int64()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    test_decontamination.benchmark(spark, [(1, "solitary")]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    expected = [
        (doc_id,) for doc_id in (-7, 9003, 9004, 9005, 9006, 9006, None, None) if rows
    ]
    assert has_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id"), expected
    )
