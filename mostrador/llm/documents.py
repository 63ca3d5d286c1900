"""Helpers for building document keys and joining results back to documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.bloom import sparse_join
from mostrador.sources.scratch import materialize


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return document_text().cast("binary").alias("data")


def document_key() -> Column:
    """Build the null-safe join key ``doc`` from the id and a text hash, which disambiguates duplicate ids."""
    return F.struct(
        document_id(), F.xxhash64(document_text()).alias("text_hash")
    ).alias("doc")


def row_struct() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys of ``excluded_docs`` without shuffling the retained rows."""
    excluded_keys = materialize(
        excluded_docs.select("doc", F.lit(True).alias("unwanted")).distinct()
    )
    joined = sparse_join(
        docs.select(document_key(), row_struct()), excluded_keys, "doc"
    )
    return joined.filter(F.col("unwanted").isNull()).select("row.*")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into a sorted ``spans`` array per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.select(
            "doc", "start", "end", (F.col("start") > prev_max_end).alias("opens")
        )
        .withColumn("run", F.count_if("opens").over(running_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans in an array."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
