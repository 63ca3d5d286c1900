"""Deduplication operators that select one row per key.

These use aggregations instead of ranking windows, so each task shuffles only one row per key,
regardless of how many rows the key has. They also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordering_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return ``order_by`` followed by the remaining non-key columns as deterministic tie-breakers."""
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *measures: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key; nulls rank lowest.

    ``measures`` are additional aggregates computed over all rows for the key.
    """
    latest = F.max(F.struct(*_ordering_columns(df, keys, order_by))).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *measures)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key; nulls sort last."""
    sort_columns = _ordering_columns(df, keys, order_by)
    nulls_last = [
        field
        for name in sort_columns
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    first_df = df.groupBy(*keys).agg(F.min(F.struct(*nulls_last)).alias("_first"))
    return first_df.select(*keys, *(f"_first.{name}" for name in sort_columns))
