"""Equi-joins that handle skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions import quoted

_HASH = "_key_hash"
_GROUP = "_key_group"

_ROWS_PER_SALT = 128
_MAX_SALTS = 4096
_MAX_HOT_KEYS = 50_000


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with a plan that lets adaptive query execution (AQE) split skewed partitions.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Common plans silently miss this
    optimization: an input just aggregated by the key keeps its partitioning, and an aggregation
    by the key after the join reuses the join's. Adding the key's hash as an extra join column
    gives the join its own partitioning, so it can always be split. It also lets the sort-merge
    join compare numbers instead of strings with common prefixes.

    No broadcast is forced; Spark broadcasts a side that it measures as small. In outer, semi
    and anti joins only the left side can be split, so ``right`` must have unique keys.
    """
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"{key} is {left_types[key]} on the left, {right_types[key]} on the right"
            )
    key_hash = F.xxhash64(*keys)
    return (
        left.withColumn(_HASH, key_hash)
        .join(right.withColumn(_HASH, key_hash), [_HASH, *keys], how)
        .drop(_HASH)
    )


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing a map or variant, which Spark cannot hash."""
    return F.xxhash64(
        *(
            quoted(name)
            for name, dtype in df.dtypes
            if not re.search(r"\bmap<|\bvariant\b(?!:)", dtype)
        )
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left`` based on row count.

    AQE detects skew by compressed size, so it misses hot keys with narrow rows. This join
    distributes a hot key's rows across salts and replicates the matching ``right`` rows per salt.
    Only keys with more than ``1 / _MAX_HOT_KEYS`` of all rows count as hot, which bounds the size
    of the broadcast. ``sizes`` holds one row per key with its ``count`` of left rows; if omitted,
    ``left`` is read a second time to compute the counts.
    """
    sizes = left.groupBy(*keys).count() if sizes is None else sizes
    hot_threshold = sizes.agg(F.sum("count") / _MAX_HOT_KEYS).scalar()
    hot_keys = F.broadcast(
        sizes.filter(
            F.col("count") > F.greatest(hot_threshold, F.lit(_ROWS_PER_SALT))
        ).select(
            *keys,
            F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(_MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )
    salts = F.coalesce("_salts", F.lit(1))
    salted = left.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.pmod(_row_hash(left), salts)
    )
    exploded = right.join(hot_keys, list(keys), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(exploded.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply :func:`adaptive_skew_join` to grouping columns, treating null keys as equal."""
    group_key = F.struct(*keys)
    return adaptive_skew_join(
        left.withColumn(_GROUP, group_key),
        right.withColumn(_GROUP, group_key).drop(*keys),
        [_GROUP],
        how,
    ).drop(_GROUP)


def matching(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key exists in ``right`` (left semi join)."""
    return adaptive_skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``left`` rows whose key is null or absent from ``right``."""
    return adaptive_skew_join(left, right.select(*keys).distinct(), keys, "left_anti")
