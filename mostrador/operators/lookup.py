"""Look up a small batch of keys in a large table without a full scan or shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from mostrador.operators.bloom import BloomFilter

_MAX_RANGES = 32


def _key_bucket_levels(keys_df: DataFrame, key: str) -> list[Column]:
    """Return expressions that bucket adjacent keys, from finest to coarsest. The last yields one bucket."""
    key_type = keys_df.schema[key].dataType
    if isinstance(key_type, IntegralType):
        return [
            *(F.shiftright(key, bits) for bits in (0, 5, 10, 15, 20, 25, 30)),
            F.isnull(key),
        ]
    if isinstance(key_type, StringType):
        return [
            *(
                F.left(key, F.length(key) - suffix_len)
                for suffix_len in (0, 2, 3, 4, 5, 6, 8)
            ),
            F.isnull(key),
        ]
    return [F.isnull(key)]


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, key: str, max_ranges: int = _MAX_RANGES
) -> DataFrame:
    """Filter ``df`` to the keys in ``batch``, allowing false positives. ``batch`` should be materialized.

    A few dozen range predicates covering the batch's keys are pushed down to the scan, which skips
    row groups and pages outside them if the files are sorted by key. A Bloom filter removes most
    remaining non-matches. Each scanned row is checked against the ranges sequentially, so use a
    lower ``max_ranges`` for unsorted files.
    """
    keys_df = batch.select(key).filter(F.isnotnull(key))
    levels = _key_bucket_levels(keys_df, key)
    count, *num_buckets = keys_df.agg(
        F.count("*"), *(F.approx_count_distinct(level, 0.2) for level in levels)
    ).first()
    if count == 0:
        return df.limit(0)
    finest_level = next(
        level for level, n in zip(levels, num_buckets, strict=True) if n <= max_ranges
    )
    ranges = keys_df.groupBy(finest_level).agg(F.min(key), F.max(key)).collect()
    in_range = df.filter(
        reduce(or_, (F.col(key).between(low, high) for _, low, high in ranges))
    )
    return BloomFilter(keys_df, count).candidates(in_range, key)
