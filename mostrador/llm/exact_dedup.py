"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass adds every digest to a counting Bloom filter and flags the counters that reach two.
The second pass probes the filter: a row with any counter below two is guaranteed to be unique and
skips the shuffle. Only the remaining candidates are shuffled and compared by full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.documents import document_id, document_text, row_struct
from mostrador.operators.bloom import BitTable, bit_mask
from mostrador.operators.joins import salted_join
from mostrador.sources.scratch import materialize

_WHITESPACE = " \t\n\v\f\r"

# Each filter block is a 64-bit integer holding 15 four-bit counters. A digest increments 3 of them.
_COUNTERS_PER_BLOCK = 15
_COUNTER_BITS = 4
_NUM_PROBES = 3
# Only non-empty blocks are stored as rows, so oversizing the filter reduces false positives at no cost.
_BLOCKS_PER_ROW = 16


def _block(num_blocks: int) -> Column:
    return F.xxhash64("digest").bitwiseAND(num_blocks - 1)


def _counter_increments() -> Column:
    """Return a bit mask that adds one to each of the digest's counters."""
    counters = [
        F.pmod(F.hash("digest", F.lit(probe)), F.lit(_COUNTERS_PER_BLOCK))
        for probe in range(_NUM_PROBES)
    ]
    return bit_mask([counter * _COUNTER_BITS for counter in counters])


def _pack_flags(block: Column, flags: Column) -> tuple[Column, Column]:
    """Interleave four blocks per word, since a flag needs only one of its counter's four bits."""
    lane = block.bitwiseAND(_COUNTER_BITS - 1).cast("int")
    return F.shiftright(block, 2).alias("word"), F.call_function(
        "shiftleft", flags, lane
    ).alias("mask")


def _build_duplicate_filter(df: DataFrame, num_blocks: int) -> BitTable:
    """Build a bit table flagging the counters incremented by at least two rows.

    Blocks are partially aggregated before the shuffle, so a hot digest costs one row per task.
    """
    block_counts = df.groupBy(_block(num_blocks).alias("block")).agg(
        F.count("*").alias("rows"),
        F.try_sum(_counter_increments()).alias("counters"),
        F.bit_or(_counter_increments()).alias("seen"),
    )
    excess_bits = F.col("counters") - F.col("seen")
    for shift in (1, 2):
        excess_bits = excess_bits.bitwiseOR(F.shiftright(excess_bits, shift))
    may_have_overflowed = F.col("rows") > 1 << _COUNTER_BITS
    flags = F.when(may_have_overflowed, F.col("seen")).otherwise(
        excess_bits.bitwiseAND(F.col("seen"))
    )
    packed_flags = materialize(
        block_counts.select(*_pack_flags(F.col("block"), flags)).filter("mask != 0")
    )
    return BitTable(packed_flags, packed_flags.count())


def flag_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag that is true for every duplicate ``digest``, with under 1% false positives.

    The broadcast filter grows with the number of duplicate digests rather than the row count, up to
    the size limit in :mod:`mostrador.operators.bloom`. Beyond half a million duplicate digests per
    megabyte, flags collide and the false positive rate rises.
    """
    num_blocks = _BLOCKS_PER_ROW << df.count().bit_length()
    return _build_duplicate_filter(df, num_blocks).mark(
        df, *_pack_flags(_block(num_blocks), _counter_increments()), "suspect"
    )


def resolve_duplicates(df: DataFrame) -> DataFrame:
    """Mark the row with the lowest ``preference`` as kept for each non-null ``digest``.

    Adds ``keeper`` (the kept row's preference), ``group_size`` and ``kept``. On a tie, only one row is kept.
    """
    flagged = flag_duplicate_candidates(df)
    unique_rows = flagged.filter("NOT suspect").withColumns(
        {
            "keeper": F.col("preference"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    candidates = materialize(
        flagged.filter("suspect").withColumn("tag", F.monotonically_increasing_id())
    )
    groups = materialize(
        candidates.groupBy("digest").agg(
            F.min(F.struct("preference", "tag")).alias("best"),
            F.count("*").alias("count"),
        )
    )
    resolved_rows = salted_join(
        candidates, groups, ["digest"], sizes=groups
    ).withColumns(
        {
            "keeper": F.col("best.preference"),
            "group_size": F.col("count"),
            "kept": F.col("tag") == F.col("best.tag"),
        }
    )
    columns = [*df.columns, "keeper", "group_size", "kept"]
    return unique_rows.select(*columns).union(resolved_rows.select(*columns))


def _digest_and_preference() -> list[Column]:
    normalized_text = document_text()
    for character in _WHITESPACE:
        normalized_text = F.replace(normalized_text, F.lit(character), F.lit(""))
    preference = F.struct(
        (-F.length(document_text())).alias("shortness"),
        document_id().isNull().alias("nameless"),
        document_id(),
    )
    return [
        F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
        preference.alias("preference"),
    ]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each document.

    Texts are compared ignoring ASCII whitespace, so null, empty and blank texts form one group.
    The longest original text is kept, with ties broken by smallest id, nulls last. Identical rows are
    treated like any other duplicates: exactly one row per group is kept. Texts are read only once.
    """
    digests = materialize(docs.select(*_digest_and_preference()))
    return resolve_duplicates(digests).select(
        "preference.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return (
        resolve_duplicates(docs.select(*_digest_and_preference(), row_struct()))
        .filter("kept")
        .select("row.*")
    )
