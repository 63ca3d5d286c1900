"""Join-based upserts for plain Parquet tables, which do not support ``MERGE``.

These follow SQL semantics. A source row overwrites every target row with the same key, even
with null values. Null keys never match, and rows are never deleted. The source is read more
than once, so it should be materialized.

Full outer joins are avoided because Spark cannot split their skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.columns import all_not_null, drop_null_keys
from mostrador.operators.joins import anti_join, adaptive_skew_join
from mostrador.sources.scratch import Scratch

_COPIES_PER_CHUNK = 10_000


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows share a key, which would make a merge nondeterministic."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count as ``_copies``."""
    counts = drop_null_keys(df, keys).groupBy(*keys).agg(F.count("*").alias("_copies"))
    return counts.filter(F.col("_copies") > 1)


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    duplicate = find_duplicate_keys(df, keys).select(*keys).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"more than one source row has the key {duplicate.asDict()}"
        )


def split_key_conflicts(
    source: DataFrame, keys: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Drop exact duplicates, then return the mergeable rows and the rows with key conflicts.

    All rows for a key are identical if their minimum equals their maximum. A single aggregation
    therefore deduplicates and detects conflicts, and reduces a hot key to two rows per task
    before the shuffle.
    """
    staged = scratch.keep(source)
    row = F.struct(*staged.columns)
    # Rows with a null key never conflict, so group them only with their exact duplicates.
    null_key_group = F.when(~all_not_null(keys), row)
    deduplicated = scratch.keep(
        staged.groupBy(*keys, null_key_group)
        .agg(F.min(row).alias("_lowest"), F.max(row).alias("_highest"))
        .select(
            "_lowest.*", (F.col("_lowest") != F.col("_highest")).alias("_is_contested")
        )
    )
    conflicting_keys = deduplicated.filter("_is_contested").select(*keys)
    mergeable = deduplicated.filter(~F.col("_is_contested")).drop("_is_contested")
    return (
        mergeable,
        adaptive_skew_join(staged, conflicting_keys, keys, "left_semi").distinct(),
    )


def split_fast_path_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the source rows that can bypass the merge, then the remaining target and source rows.

    In a full extract, nearly every key appears exactly once and matches at most one target row.
    Merging such a key yields its source row, so only the remaining (slow-path) rows need to be
    deduplicated and merged. They are identified by shuffling only the key columns. Their keys are
    materialized so that Spark knows their size; as long as they can be broadcast, neither table is
    fully shuffled. The slow-path target rows are also materialized, so that a merge can count a
    hot key's duplicates without a join.
    """
    tagged_keys = target.select(*keys, F.lit(0).alias("_sent")).union(
        source.select(*keys, F.lit(1))
    )
    source_count = F.sum("_sent")
    slow_path_keys = scratch.keep(
        drop_null_keys(tagged_keys, keys)
        .groupBy(*keys)
        .agg(
            ((source_count != 1) | (F.count("*") - source_count > 1)).alias("_special")
        )
        .filter("_special")
    )

    def filter_slow_path(df: DataFrame) -> DataFrame:
        flagged = adaptive_skew_join(df, slow_path_keys, keys, "left")
        return flagged.filter(F.isnotnull("_special") | ~all_not_null(keys)).select(
            *df.columns
        )

    fast_path_rows = adaptive_skew_join(
        drop_null_keys(source, keys), slow_path_keys, keys, "left_anti"
    )
    return (
        fast_path_rows,
        scratch.keep(filter_slow_path(target)),
        filter_slow_path(source),
    )


def replace_by_key(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert like :func:`upsert_all`, assuming unique keys on both sides. Only the source's keys are joined."""
    return adaptive_skew_join(
        target, source.select(*keys), keys, "left_anti"
    ).unionByName(source)


def _replicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each row ``_copies - 1`` times, in chunks so that large counts are distributed across tasks."""
    start, copies = F.col("_first"), F.col("_copies")
    return (
        df.withColumn(
            "_first", F.explode(F.sequence(F.lit(2), copies, F.lit(_COPIES_PER_CHUNK)))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism, *keys, start)
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(start, F.least(start + _COPIES_PER_CHUNK - 1, copies))
            ),
        )
        .drop("_copies", "_first", "_copy")
    )


def upsert_all(
    target: DataFrame, source: DataFrame, keys: Sequence[str], check_keys: bool = True
) -> DataFrame:
    """Update all columns of matched rows and insert unmatched source rows.

    No target values are retained, so matched rows are replaced outright. If a key is duplicated
    in the target, its source row is replicated to preserve the row count. Disable ``check_keys``
    when the source keys are unique by construction.
    """
    if check_keys:
        assert_unique_keys(source, keys)
    replicated = _replicate_rows(
        adaptive_skew_join(source, find_duplicate_keys(target, keys), keys), keys
    )
    return (
        replace_by_key(target, source, keys)
        .unionByName(replicated)
        .select(*target.columns)
    )


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] = lambda new_rows: new_rows,
    check_keys: bool = True,
) -> DataFrame:
    """Overwrite the ``update`` columns of matched rows and insert unmatched source rows.

    ``complete`` adds the target columns missing from the source, such as an id, to inserted rows.
    """
    if check_keys:
        assert_unique_keys(source, keys)
    value_columns = [name for name in source.columns if name not in keys]
    changes = drop_null_keys(source, keys).select(
        *keys, F.struct(*value_columns).alias("_source")
    )

    is_matched = F.col("_source").isNotNull()
    updated = adaptive_skew_join(target, changes, keys, "left").withColumns(
        {
            name: F.when(is_matched, F.col(f"_source.{name}")).otherwise(F.col(name))
            for name in update
        }
    )
    unmatched = anti_join(changes, target, keys).select(*keys, "_source.*")
    inserted = unmatched.unionByName(source.filter(~all_not_null(keys)))
    return updated.select(*target.columns).unionByName(complete(inserted))
