"""Exact substring deduplication using suffix arrays over bounded-size blocks.

A corpus is too large to index on one machine, so its windows (substrings of the minimum length) are
partitioned such that identical windows always land in the same bucket:

1. A window's *anchor* is its minimizer, the smallest of its n-gram hashes, which depends only on its
   bytes. Adjacent windows usually share an anchor and are shuffled as one range, without their bytes.
2. A window whose anchor occurs only once is unique. Every other anchor is assigned a bucket
   (``home``) keyed by one text that contains it, so that a duplicated passage stays contiguous.
3. The resulting *regions* are extracted and counted. Whole buckets are batched into blocks and
   indexed by :mod:`mostrador.llm.bwt`, which determines whether each window repeats.
4. Regions in a skewed bucket (one larger than a block) are repartitioned from step 1 into finer
   buckets. Anchor selection now avoids the n-grams in a *sample* of that bucket, so windows that
   extend past a very common passage are distributed by their distinguishing content.

Anchors and samples only determine where bytes are compared, so they affect cost but never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.bwt import count_window_occurrences
from mostrador.llm.documents import document_bytes, document_key, merge_spans
from mostrador.operators.bloom import BloomFilter, sparse_join
from mostrador.operators.joins import salted_join
from mostrador.sources.scratch import Scratch, materialize
from mostrador.sources.workers import map_rows, get_column_type

# Long texts are processed in chunks of this many windows, which also bounds the length of a region.
_CHUNK_BYTES = 1 << 15
_TEXT_COLUMNS = ("key", "data", "copies")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Dealing:
    """Partitioning scheme that buckets windows of ``window`` bytes by anchors of ``gram`` bytes."""

    window: int
    gram: int
    home_by_text: bool = False

    @property
    def grams_per_window(self) -> int:
        return self.window - self.gram + 1

    @property
    def is_finest(self) -> bool:
        """Whether each window is its own anchor and bucket, in which case no bucket can be skewed."""
        return self.gram == self.window and not self.home_by_text

    def finer(self) -> "_Dealing":
        slack = (
            self.window // 2 if self.home_by_text else (self.window - self.gram) // 4
        )
        return _Dealing(self.window, self.window - slack)


def _gram_hashes(chunk: bytes, gram_size: int) -> np.ndarray:
    """Hash the ``gram_size`` bytes at each position by combining hashes of doubling length."""
    length = 8 if gram_size >= 8 else 1
    hashes = (
        np.ndarray(len(chunk) - length + 1, f"<u{length}", chunk, strides=1)
        * _HASH_MULTIPLIER
    )
    while length < gram_size:
        step = min(length, gram_size - length)
        hashes ^= hashes >> np.uint64(29)
        hashes = (hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]) * _HASH_MULTIPLIER
        length += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    length = 1
    while length < width:
        step = min(length, width - length)
        values = np.minimum(values[:-step], values[step:])
        length += step
    return values


def _run_bounds(anchors: np.ndarray, max_run_length: int | None) -> np.ndarray:
    """Return the start of each run of equal anchors, followed by the end of the last run.

    Periodic text can produce arbitrarily long runs. Splitting them into equal lengths lets them be deduplicated.
    """
    bounds = np.concatenate(
        [[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]]
    )
    if max_run_length is not None:
        offset_in_run = np.arange(len(anchors)) - np.repeat(
            bounds[:-1], np.diff(bounds)
        )
        bounds = np.append(
            np.flatnonzero(offset_in_run % max_run_length == 0), len(anchors)
        )
    return bounds.astype(np.int32)


def _with_excluded_grams(gram_size: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Append to each text the sorted n-gram hashes of its ``part`` group's leading sample rows, if any."""
    for _, group in groupby(rows, itemgetter(0)):
        excluded_hashes = None
        for is_sample, texts in groupby(group, itemgetter(1)):
            if is_sample:
                excluded_hashes = np.sort(
                    np.concatenate(
                        [_gram_hashes(data, gram_size) for *_, data, _ in texts]
                    )
                )
            else:
                yield from ((*text[2:], excluded_hashes) for text in texts)


def _anchor_ranges(dealing: _Dealing, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each chunk's same-anchor window ranges, flagging anchors that repeat in the chunk or via ``copies``."""
    for key, data, copies, excluded_hashes in _with_excluded_grams(dealing.gram, rows):
        for offset in range(0, len(data) - dealing.window + 1, _CHUNK_BYTES):
            hashes = _gram_hashes(
                data[offset : offset + _CHUNK_BYTES + dealing.window - 1], dealing.gram
            )
            if excluded_hashes is not None:
                is_excluded = (
                    excluded_hashes.take(
                        np.searchsorted(excluded_hashes, hashes), mode="clip"
                    )
                    == hashes
                )
                hashes = hashes >> np.uint64(1) | is_excluded.astype(
                    np.uint64
                ) << np.uint64(63)
            min_hashes = _sliding_minimum(hashes, dealing.grams_per_window)
            bounds = _run_bounds(
                min_hashes, None if dealing.home_by_text else dealing.grams_per_window
            )
            anchors = min_hashes[bounds[:-1]]
            hashes = np.sort(hashes)
            duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
            is_repeated = (
                np.isin(anchors, duplicates)
                if duplicates.size and copies == 1
                else np.full(len(anchors), copies > 1)
            )
            yield key, offset, anchors.view(np.int64), bounds[:-1] + offset, np.diff(
                bounds
            ), is_repeated


def _extract_regions(dealing: _Dealing, texts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge each text's adjacent ranges that share a bucket, and extract the bytes their windows cover."""
    for key, data, copies, *ranges in texts:
        merged = []
        for start, n_windows, bucket in zip(*ranges, strict=True):
            if (
                dealing.home_by_text
                and merged
                and merged[-1][1:] == [start, bucket]
                and start % _CHUNK_BYTES
            ):
                merged[-1][1] += n_windows
            else:
                merged.append([start, start + n_windows, bucket])
        for start, end, bucket in merged:
            region = data[start : end + dealing.window - 1]
            yield key, start, sha256(region).digest(), bucket, region, copies


def _regions(
    texts: DataFrame, parts: DataFrame, dealing: _Dealing, scratch: Scratch
) -> DataFrame:
    """Return regions (``key``, ``offset``, ``digest``, ``home``, ``data``) covering each candidate window once."""
    key_field = f"key {get_column_type(texts, 'key')}"
    schema = f"{key_field}, piece int, anchor array<long>, start array<int>, windows array<int>, recurs array<boolean>"
    chunks = map_rows(
        parts.select("part", "is_example", *_TEXT_COLUMNS),
        partial(_anchor_ranges, dealing),
        schema,
    )
    with Scratch(texts.sparkSession) as temp_scratch:
        ranges = temp_scratch.keep(
            chunks.select(
                "key",
                "piece",
                F.inline(F.arrays_zip("anchor", "start", "windows", "recurs")),
            )
        )
        bucket = (
            F.min(F.xxhash64("key", "piece"))
            if dealing.home_by_text
            else F.col("anchor")
        )
        anchors = temp_scratch.keep(
            ranges.groupBy("anchor")
            .agg(
                F.count("*").alias("count"),
                F.max("recurs").alias("recurs"),
                bucket.alias("home"),
            )
            .filter("count > 1 OR recurs")
        )
        candidates = BloomFilter(anchors.select("anchor")).candidates(
            ranges.drop("piece", "recurs"), "anchor"
        )
        ranges_by_key = scratch.keep(
            salted_join(
                candidates, anchors.select("anchor", "home"), ["anchor"], sizes=anchors
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("start", "windows", "home"))).alias(
                    "ranges"
                )
            )
        )
    candidate_texts = (
        BloomFilter(ranges_by_key.select("key"))
        .candidates(texts, "key")
        .join(ranges_by_key, "key")
    )
    return map_rows(
        candidate_texts.select(
            *_TEXT_COLUMNS, "ranges.start", "ranges.windows", "ranges.home"
        ),
        partial(_extract_regions, dealing),
        f"{key_field}, offset int, digest binary, home long, data binary, copies long",
    )


def _find_block_repeats(block: list[tuple], window: int) -> Iterator[tuple]:
    """Yield runs of repeated windows in each region of a block. Windows that span regions have zero weight."""
    digests, regions, copies = zip(*block, strict=True)
    # The separator byte prevents runs from merging across regions, even with one-byte windows.
    text = np.frombuffer(b"\0".join(regions), np.uint8)
    offsets = np.cumsum([0, *(len(region) + 1 for region in regions)])
    weights = np.zeros(len(text))
    for offset, region, weight in zip(offsets, regions, copies, strict=False):
        weights[offset : offset + len(region) - window + 1] = weight
    is_repeated = (count_window_occurrences(text, weights, window) > 1) & (weights > 0)
    runs = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False)).reshape(
        -1, 2
    )
    region_ids = np.searchsorted(offsets, runs[:, 0], side="right") - 1
    for region_id, (start, end) in zip(
        region_ids, (runs - offsets[region_ids, None]).tolist(), strict=True
    ):
        yield digests[region_id], start, end


def _index_blocks(
    window: int, block_bytes: int, regions: Iterator[tuple]
) -> Iterator[tuple]:
    """Batch regions into blocks of whole buckets and index each block. Input must be sorted by bucket."""
    block, size, previous_bucket = [], 0, None
    for bucket, digest, data, copies in regions:
        if size >= block_bytes and bucket != previous_bucket:
            yield from _find_block_repeats(block, window)
            block, size = [], 0
        block.append((digest, data, copies))
        size, previous_bucket = size + len(data), bucket
    if block:
        yield from _find_block_repeats(block, window)


def _split_skewed_buckets(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Salt each skewed bucket of ``size`` bytes into ``part`` groups that all start with the same sample rows."""
    n_salts = F.ceil(F.col("size") / block_bytes)
    key_hash = F.xxhash64("key")
    samples = texts.filter(F.pmod(key_hash, 8 * n_salts) == 0).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = texts.withColumns(
        {"salt": F.pmod(key_hash, n_salts), "is_example": F.lit(False)}
    )
    rows = (
        samples.withColumn("is_example", F.lit(True))
        .union(salted)
        .withColumn("part", F.struct("home", "salt"))
    )
    return rows.repartition("part").sortWithinPartitions("part", F.desc("is_example"))


def _find_repeated_windows(
    texts: DataFrame, dealing: _Dealing, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the ``start`` and ``end`` of each run of repeated windows in texts (``key``, ``data``, ``copies``)."""
    unsalted = texts.withColumns({"part": F.lit(0), "is_example": F.lit(False)})
    parts = (
        unsalted if dealing.home_by_text else _split_skewed_buckets(texts, block_bytes)
    )
    regions = scratch.keep(_regions(texts, parts, dealing, scratch))
    unique_regions = scratch.keep(
        regions.groupBy("home", "digest", "data").agg(F.sum("copies").alias("copies"))
    )
    buckets = unique_regions.groupBy("home").agg(
        F.sum(F.length("data")).alias("size"), F.count("*").alias("count")
    )
    skewed = scratch.keep(buckets.filter(F.col("size") > block_bytes))

    def find_repeats(df: DataFrame) -> DataFrame:
        by_bucket = (
            df.select("home", "digest", "data", "copies")
            .repartition("home")
            .sortWithinPartitions("home")
        )
        return map_rows(
            by_bucket,
            partial(_index_blocks, dealing.window, block_bytes),
            "key binary, start int, end int",
        )

    if dealing.is_finest or skewed.isEmpty():
        repeats = find_repeats(unique_regions)
    else:
        # A Bloom filter false positive is harmless: the whole bucket is just repartitioned again.
        flagged = BloomFilter(skewed.select("home")).mark(
            unique_regions, "home", "crowded"
        )
        with_sizes = salted_join(
            flagged.filter("crowded"), skewed, ["home"], "left", sizes=skewed
        ).fillna(1, ["size"])
        skewed_texts = scratch.keep(
            with_sizes.withColumnRenamed("digest", "key").select(
                *_TEXT_COLUMNS, "home", "size"
            )
        )
        repeats = find_repeats(flagged.filter("NOT crowded")).union(
            _find_repeated_windows(skewed_texts, dealing.finer(), block_bytes, scratch)
        )
    joined = salted_join(
        regions.select("key", "offset", "digest"),
        repeats.toDF("digest", "start", "end"),
        ["digest"],
    )
    return joined.select(
        "key",
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end")),
    )


def _remove_spans(documents: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, data, spans in documents:
        kept_starts = [0, *(span["end"] for span in spans)]
        kept_ends = [*(span["start"] for span in spans), len(data)]
        yield doc_id, len(data), spans, b"".join(
            data[a:b] for a, b in zip(kept_starts, kept_ends, strict=True)
        )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may overlap or be in the same document, but never
    span documents, and all of them are removed. Returns ``doc_id``, ``n_bytes``, the maximal removed
    ``spans`` (byte offsets ``start`` and exclusive ``end``) and the ``kept`` bytes, which may contain
    partial characters. Null texts are treated as empty, and repeated rows count as duplicates.
    A task indexes at most twice ``block_bytes`` at a time; this setting does not affect the result.
    """
    if min_bytes < 1 or block_bytes < 1:
        raise ValueError("min_bytes and block_bytes must be positive")
    texts = docs.select(document_key(), document_bytes())
    partitioning = _Dealing(min_bytes, max(min_bytes * 8 // 25, 1), home_by_text=True)
    with Scratch(docs.sparkSession) as scratch:
        keyed_texts = texts.select(
            F.col("doc").alias("key"), "data", F.lit(1).alias("copies")
        )
        windows = _find_repeated_windows(
            keyed_texts, partitioning, block_bytes, scratch
        )
        byte_ranges = windows.select(
            F.col("key").alias("doc"),
            "start",
            (F.col("end") + min_bytes - 1).alias("end"),
        )
        spans = materialize(merge_spans(byte_ranges))
    return map_rows(
        sparse_join(texts, spans, "doc").select(
            "doc.doc_id", "data", F.coalesce("spans", F.array()).alias("spans")
        ),
        _remove_spans,
        f"doc_id long, n_bytes long, spans {get_column_type(spans, 'spans')}, kept binary",
    )
