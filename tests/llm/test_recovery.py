"""Test that task retries and resumed runs produce the same results as failure-free runs."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

import corpus_pipeline
from mostrador.llm import token_files, warc
from mostrador.llm.stages import StageCache
from mostrador.sources.workers import map_rows
from tests.llm import test_token_files, test_warc
from tests.llm.corpora import documents, read_input_rows, has_same_rows


def map_rows_losing_first_attempts(df, function, columns):
    def process_then_fail_first_attempt(rows):
        yield from function(rows)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost after writing its files")

    return map_rows(df, process_then_fail_first_attempt, columns)


def test_shards_from_failed_task_attempts_are_ignored(
    spread_spark, tmp_path, monkeypatch
):
    def write_and_read(output_dir):
        config = token_files.TokenizerConfig(
            test_token_files.tokenizer_path(), 2, by_word=True
        )
        token_files.write_token_files(
            documents(spread_spark, test_token_files.ROWS),
            str(output_dir),
            config,
            3000,
        )
        return token_files.read_token_files(spread_spark, str(output_dir))

    expected = write_and_read(tmp_path / "calm").collect()
    monkeypatch.setattr(token_files, "map_rows", map_rows_losing_first_attempts)
    assert has_same_rows(write_and_read(tmp_path / "troubled"), map(tuple, expected))
    manifest_count = spread_spark.read.parquet(f"{tmp_path}/troubled/manifest").count()
    assert len(list(tmp_path.glob("troubled/*.tokens"))) == 2 * manifest_count


def test_archives_from_failed_task_attempts_are_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "map_rows", map_rows_losing_first_attempts)
    manifest = warc.write_archives(
        test_warc.pages(spark, test_warc.PAGES), str(tmp_path)
    )
    records = warc.describe_records(warc.read_chunks(manifest)).select(
        test_warc.METADATA_COLUMNS
    )
    assert has_same_rows(records, test_warc.brute_force(test_warc.PAGES))
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2 * manifest.count()


def test_stage_cache_reuses_only_completed_stages_and_rejects_changed_inputs(
    spark, tmp_path
):
    def get_or_compute(compute):
        return StageCache(spark, f"{tmp_path}/stages", [f"{tmp_path}/input"]).get(
            "first", compute
        )

    (tmp_path / "input").write_text("one")
    with pytest.raises(PySparkException):
        get_or_compute(lambda: spark.range(5).filter("assert_true(id < 4) IS NULL"))
    assert (
        get_or_compute(lambda: spark.range(3)).count()
        == get_or_compute(pytest.fail).count()
        == 3
    )
    (tmp_path / "input").write_text("another")
    with pytest.raises(ValueError, match="other input files"):
        get_or_compute(pytest.fail)


def test_pipeline_resumes_after_last_completed_stage(
    spark, data_root, tmp_path, monkeypatch
):
    def run_pipeline(first_stage, second_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage), last_stage],
        )
        corpus_pipeline.main(
            [
                str(data_root / "sf0.001"),
                f"{tmp_path}/tokens",
                "--stages",
                f"{tmp_path}/stages",
            ]
        )

    def interrupt(*_):
        raise InterruptedError

    last_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    with pytest.raises(InterruptedError):
        run_pipeline(
            lambda spark, docs, input_dir: docs.filter("doc_id % 2 = 0"), interrupt
        )
    run_pipeline(
        interrupt, lambda spark, docs, input_dir: docs.filter("doc_id % 3 = 0")
    )
    expected = [
        row
        for row in read_input_rows(data_root, "documents", "doc_id", scale="sf0.001")
        if row[0] % 6 == 0
    ]
    assert has_same_rows(
        token_files.read_token_files(spark, f"{tmp_path}/tokens").select("doc_id"),
        expected,
    )
