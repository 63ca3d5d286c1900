"""Size-limited Bloom filters, built and probed using only column expressions.

They filter out non-matching rows before a join's shuffle. There are no false negatives, so filter
size only affects shuffle volume. The limit defaults to 64 MB; set
``spark.mostrador.bloomFilter.maxMegabytes`` to match the available executor memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName

MAX_SIZE_CONF_KEY = "spark.mostrador.bloomFilter.maxMegabytes"
MAX_WORDS = 1 << 23
_WORDS_PER_MEGABYTE = 1 << 17
_MAX_MEGABYTES = 1024
_PAGE_BITS = 8
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_SATURATION_KEYS_PER_WORD = (
    24  # At this load and above, the false positive rate exceeds one third.
)


def _max_words(spark: SparkSession) -> int:
    if (setting := spark.conf.get(MAX_SIZE_CONF_KEY, None)) is None:
        return MAX_WORDS
    megabytes = int(setting)
    if not 0 < megabytes <= _MAX_MEGABYTES or megabytes.bit_count() != 1:
        raise ValueError(
            f"{MAX_SIZE_CONF_KEY} must be a power of two up to {_MAX_MEGABYTES}"
        )
    return megabytes * _WORDS_PER_MEGABYTE


class BitTable:
    """An array of 64-bit words, capped at the session's size limit because it is broadcast.

    ``bits`` has ``word`` and ``mask`` columns. Out-of-range word indices wrap around.
    """

    def __init__(self, bits: DataFrame, word_count: int):
        self._size = min(
            1 << max((word_count - 1).bit_length(), _PAGE_BITS),
            _max_words(bits.sparkSession),
        )
        zero_words = bits.sparkSession.range(self._size).withColumn("mask", F.lit(0))
        self._pages = (
            bits.select(self._wrapped(F.col("word")).alias("word"), "mask")
            .union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("mask").alias("mask"))
            .groupBy(F.shiftright("word", _PAGE_BITS).alias("_page"))
            .agg(
                F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias(
                    "_words"
                )
            )
        )

    def _wrapped(self, word_index: Column) -> Column:
        return word_index.bitwiseAND(self._size - 1)

    def mark(
        self, df: DataFrame, word_index: Column, mask: Column, name: str
    ) -> DataFrame:
        """Add a boolean column ``name``, true if the word at ``word_index`` has all bits of ``mask`` set."""
        word_index = self._wrapped(word_index)
        stored_word = F.get(
            "_words", word_index.bitwiseAND((1 << _PAGE_BITS) - 1).cast("int")
        )
        return (
            df.join(
                F.broadcast(self._pages),
                F.shiftright(word_index, _PAGE_BITS) == F.col("_page"),
            )
            .withColumn(name, stored_word.bitwiseAND(mask) == mask)
            .drop("_page", "_words")
        )


def bit_mask(positions: list[Column]) -> Column:
    """Return a 64-bit word with the bits at ``positions`` set."""
    mask = F.lit(0).cast("long")
    for position in positions:
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        )
    return mask


def _word_and_mask(key: ColumnOrName) -> tuple[Column, Column]:
    """Hash ``key`` into a word index (from the low bits) and a bit mask (from the high bits)."""
    key_hash = F.xxhash64(key)
    return key_hash, bit_mask(
        [
            F.shiftright(key_hash, 40 + 6 * i).bitwiseAND(63)
            for i in range(_BITS_PER_KEY)
        ]
    )


class BloomFilter:
    """A Bloom filter over a single-column DataFrame, which is scanned twice unless ``count`` is given.

    If the keys would saturate the largest allowed filter, none is built and every row passes.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        count = keys.count() if count is None else count
        word_index, mask = _word_and_mask(keys.columns[0])
        bits = keys.select(word_index.alias("word"), mask.alias("mask"))
        is_selective = count < _max_words(keys.sparkSession) * _SATURATION_KEYS_PER_WORD
        self._table = BitTable(bits, count // _KEYS_PER_WORD) if is_selective else None

    def mark(self, df: DataFrame, key: ColumnOrName, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if ``key`` is definitely absent.

        ``key`` must have the same data type as the filter's keys.
        """
        if self._table is None:
            return df.withColumn(name, F.lit(True))
        return self._table.mark(df, *_word_and_mask(key), name)

    def candidates(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter, including false positives."""
        return self.mark(df, key, "_candidate").filter("_candidate").drop("_candidate")


def sparse_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join wide ``rows`` to a materialized ``lookup_df`` that matches a minority of them.

    ``rows`` is scanned twice so that rows rejected by the Bloom filter can skip the shuffle.
    """
    flagged_df = BloomFilter(lookup_df.select(key)).mark(rows, key, "_candidate")
    joined_df = flagged_df.filter("_candidate").join(lookup_df, key, "left")
    return joined_df.unionByName(
        flagged_df.filter("NOT _candidate"), allowMissingColumns=True
    ).drop("_candidate")
