"""Jobs that run each corpus operator on a data directory with production settings and return a compact report.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each as ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.decontamination import find_contamination
from mostrador.llm.documents import total_span_length
from mostrador.llm.exact_dedup import find_exact_duplicates
from mostrador.llm.line_templates import drop_recurring_lines
from mostrador.llm.mixing import MixConfig, plan_mix
from mostrador.llm.near_dedup import SimilarityConfig, find_near_duplicates
from mostrador.llm.quality import score_quality
from mostrador.llm.repeated_passages import remove_repeated_passages
from mostrador.llm.secret_scan import RANDOM_KIND, find_secrets
from mostrador.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from mostrador.llm.warc import describe_records, read_chunks, write_archives
from mostrador.sources.scratch import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def tokenize_and_verify(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the 49k word tokenizer, then read them back and summarize each document.

    Without an ``output_dir``, the files last only until the application exits. ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable on the machine that submits the job.
    """
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    ).absolute()
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        output_dir,
        TokenizerConfig(f"file://{tokenizer_path}", end_id=2, by_word=True),
    )
    return read_token_files(docs.sparkSession, output_dir, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in at least three documents."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, token count and checksum."""
    return tokenize_and_verify(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and from which items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        total_span_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and report each document's removals and remaining-text digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with source weights cycling through 5, 2, 1 and at most three epochs."""
    usage = plan_mix(
        read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG
    ).usage()
    return usage.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace, and which row is kept."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier trained without the holdout labels."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (80% word bigram similarity) and whether the document is kept."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, threshold=0.8),
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back and summarize the records."""
    paths = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archives")
    )
    records = describe_records(read_chunks(paths, with_data=False))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )
