"""Benchmark contamination detection with a prefix-filtered set join, using only DataFrame operations.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
contains enough of that set must contain a shingle from any sufficiently long prefix of it (Chaudhuri,
Ganti and Kaushik, 2006). Shingles are ordered by ascending corpus frequency, so the prefix
matches few documents. Length and position filters prune candidates that cannot fit the window,
and the rest are verified word by word. All texts are split into words once, and only those
that contain a prefix shingle are split a second time.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.documents import (
    ascii_lower,
    document_id,
    document_key,
    document_text,
    merge_spans,
    exclude_documents,
)
from mostrador.operators.bloom import BloomFilter
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.sources.scratch import Scratch, materialize

# Matches digits, lower-case letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same pattern with ranges expanded: Java tests ranges one by one but uses a lookup table for single characters.
_EXPANDED_WORD_PATTERN = "[^{}]+".format(
    "".join(
        rf"\x{code:02X}" for code in range(128) if not re.match(WORD_PATTERN, chr(code))
    )
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark window.

    A window is ``window_words`` consecutive words of an item, or a shorter item in full. It matches a
    document span of equal length that contains at least a ``containment`` fraction of its shingles,
    each at the same offset. The default of 1 requires an exact word match, regardless of ``shingle_words``.
    """

    window_words: int = 10
    shingle_words: int = 4
    containment: float = 1.0

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit into a window, and containment must lie in (0, 1]"
            )


def _words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(document_text()), F.lit(_EXPANDED_WORD_PATTERN), 0
    ).alias("words")


def _shingle_hash(words_col: str, position_col: str) -> Column:
    return F.xxhash64(
        F.slice(words_col, F.col(position_col) + 1, F.col("width"))
    ).alias("shingle")


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Split benchmark items into sliding word windows, as rows of ``item_id``, ``window`` and ``window_id``."""
    items = benchmark.select(F.col("item_id").cast("string"), _words()).filter(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    return (
        items.withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.slice("words", F.col("first"), config.window_words).alias("window"),
        )
        .withColumn("window_id", F.unhex(F.sha2(F.array_join("window", " "), 256)))
        .distinct()
    )


def _window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode each distinct window into shingles of ``width`` words, with the count ``needed`` for a match."""
    return (
        windows.select("window_id", "window")
        .distinct()
        .withColumn("width", F.least(F.size("window"), F.lit(config.shingle_words)))
        .withColumn("shingles", F.size("window") - F.col("width") + 1)
        .withColumn(
            "needed",
            F.greatest(
                F.ceil(F.round(F.col("shingles") * config.containment, 6)), F.lit(1)
            ),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1)))
        .select("*", _shingle_hash("window", "offset"))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Generate a shingle of each width at each ``position``, which is null for a document with no words.

    Each row carries its document's full ``words`` array, which must be dropped or sliced before persisting.
    """
    return (
        docs.select(document_key(), _words())
        .select("doc", "words", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .select("doc", "words", "position", "width", _shingle_hash("words", "position"))
    )


def _find_candidate_shingles(
    document_shingles: DataFrame, window_shingles: DataFrame, first_width: int
) -> DataFrame:
    """Select document shingles that may occur in a window using a Bloom filter, flagged as ``candidate``.

    The first row of each document is always kept, so listing the documents needs no extra scan.
    """
    is_first_row = (F.coalesce("position", F.lit(0)) == 0) & (
        F.col("width") == first_width
    )
    return (
        BloomFilter(window_shingles.select("shingle"))
        .mark(document_shingles, "shingle", "candidate")
        .filter(F.col("candidate") | is_first_row)
        .select(
            *("doc", "shingle", "candidate"),
            is_first_row.alias("opens_document"),
            F.size("words").cast("long").alias("n_words"),
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match must contain at least one."""
    frequencies = (
        candidates.filter("candidate")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        adaptive_skew_join(window_shingles, frequencies, ["shingle"], "left")
        .withColumn("rarity", F.row_number().over(by_frequency))
        .filter("rarity <= shingles - needed + 1 AND frequency IS NOT NULL")
        .drop("rarity", "frequency")
    )


def _build_probes(
    document_shingles: DataFrame, prefix_filter: BloomFilter, config: MatchConfig
) -> DataFrame:
    """Return shingles that pass the prefix filter, with the ``context`` words an enclosing window could cover."""
    radius = F.when(
        F.col("width") == config.shingle_words, config.window_words - F.col("width")
    ).otherwise(0)
    context_start = F.greatest(F.col("position") - radius, F.lit(0))
    context = F.slice("words", context_start + 1, F.col("width") + 2 * radius)
    return prefix_filter.candidates(document_shingles, "shingle").select(
        *("doc", "position", "width", "shingle"),
        F.size("words").cast("long").alias("n_words"),
        context_start.alias("context_start"),
        context.alias("context"),
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return verified matches as rows of ``doc``, ``window_id`` and the ``start`` and ``end`` word offsets."""
    start = F.col("position") - F.col("offset")
    end = start + F.size("window")
    is_long_enough = F.col("n_words") >= F.size("window")
    is_in_bounds = (start >= 0) & (end <= F.col("n_words"))

    def shingle_matches(shingle_start: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - F.col("context_start") + shingle_start, F.col("width")
        )
        return doc_shingle == F.slice("window", shingle_start, F.col("width"))

    match_count = F.size(F.filter(F.sequence(F.lit(1), "shingles"), shingle_matches))
    return (
        salted_join(probes, prefixes, ["shingle", "width"])
        .filter(F.when(is_long_enough & is_in_bounds, match_count >= F.col("needed")))
        .select("doc", "window_id", start.alias("start"), end.alias("end"))
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.keep(_item_windows(benchmark, config))
        window_shingles = scratch.keep(_window_shingles(windows, config))
        # Collects at most ``shingle_words`` values, and only one unless some items are shorter than a shingle.
        widths = [
            row.width for row in window_shingles.select("width").distinct().collect()
        ] or [1]
        texts = docs.select(document_id(), document_text())
        candidates = scratch.keep(
            _find_candidate_shingles(
                _document_shingles(texts, widths), window_shingles, widths[0]
            )
        )
        prefixes = scratch.keep(_select_prefix_shingles(window_shingles, candidates))
        prefix_filter = BloomFilter(prefixes.select("shingle"))
        candidate_keys = scratch.keep(
            prefix_filter.candidates(candidates.filter("candidate"), "shingle")
            .select("doc")
            .distinct()
        )
        candidate_texts = BloomFilter(candidate_keys).candidates(texts, document_key())
        probes = scratch.keep(
            _build_probes(
                _document_shingles(candidate_texts, widths), prefix_filter, config
            )
        )
        occurrences = scratch.keep(_find_occurrences(probes, prefixes))
        matched_items = (
            salted_join(
                occurrences.select("doc", "window_id").distinct(),
                windows.drop("window"),
                ["window_id"],
            )
            .groupBy("doc")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        word_counts = candidates.filter("opens_document").select("doc", "n_words")
        return materialize(
            word_counts.join(merge_spans(occurrences), "doc", "left").join(
                matched_items, "doc", "left"
            )
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words``, the matched word ``spans`` and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Matching is case-insensitive for A to Z, and
    ASCII punctuation acts only as a word separator. Spans are zero-based, end-exclusive word offsets.
    Matched item ids are deduplicated and sorted as strings.

    Null and empty texts have no words, in either table. An item with a null id produces matches but is
    omitted from ``item_ids``. Duplicate items count once, and duplicate documents each get the same result.
    """
    return _compute_contamination(docs, benchmark, config).select(
        "doc.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents in which :func:`find_contamination` finds a match, preserving all input columns."""
    return exclude_documents(
        docs,
        _compute_contamination(docs, benchmark, config).filter(
            F.col("spans").isNotNull()
        ),
    )
