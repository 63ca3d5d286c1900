"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage's output is written as Parquet and read back as the next stage's input, so a stage can be
rerun or inspected on its own. All stages but the last preserve the input schema, including extra columns.

Every stage handles null ids, texts and sources, texts of any length and empty tables. Null text is treated
as empty. Duplicate rows are kept or dropped together until deduplication reduces them to one.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.decontamination import drop_contaminated
from mostrador.llm.jobs import (
    DEFAULT_MIX_CONFIG,
    QUALITY_THRESHOLD,
    read_table,
    tokenize_and_verify,
    training_labels,
)
from mostrador.llm.mixing import mix_documents
from mostrador.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from mostrador.llm.quality import drop_low_quality
from mostrador.llm.stages import StageCache
from mostrador.session import build_session
from mostrador.sources.scratch import Scratch, materialize

INPUTS = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table in ``sf_dir``."""
    return drop_low_quality(docs, training_labels(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% five-word shingle overlap); keep all empty texts."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a ``benchmark`` item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping documents with no words."""
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Write token files and return the location, length and checksum of each document copy."""
    return tokenize_and_verify(docs, token_folder)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_folder: str | None = None,
    stage_folder: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's report.

    Token files are written to ``token_folder``, which must be empty or new; if omitted, they last only
    as long as the application. If ``stage_folder`` is set, intermediate outputs are persisted there, and
    a later run on the same input files skips the completed stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_paths = [f"{sf_dir}/{table}.parquet" for table in INPUTS]
    with Scratch(spark) as scratch:
        stage_cache = StageCache(spark, stage_folder or scratch.new_path(), input_paths)
        for name, stage in STAGES[:-1]:
            docs = stage_cache.get(name, partial(stage, spark, docs, sf_dir))
        return materialize(STAGES[-1][1](spark, docs, sf_dir, token_folder))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help=f"the folder with the tables {', '.join(INPUTS)}"
    )
    parser.add_argument("tokens", help="an empty or new folder for the token files")
    parser.add_argument(
        "--stages",
        help="keep each stage's result in this folder, and resume from those in it",
    )
    options = parser.parse_args(argv)
    report = run(build_session(), options.corpus, options.tokens, options.stages)
    report.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
