"""Read and write token ids as flat binary files that can be memory-mapped for training.

A folder contains shards of three little-endian files each, and a Parquet ``manifest`` that lists them:

* ``<shard>.tokens``: the token ids of all its documents, as unsigned integers of ``token_bytes`` bytes.
* ``<shard>.offsets``: unsigned 64-bit token offsets into that file, one per document plus an end offset.
* ``<shard>.ids``: each non-null ``doc_id`` as a signed 64-bit integer; documents with a null id come last.

The manifest's ``base`` is the prefix sum of the shards' ``n_tokens``. Adding it to a shard offset gives
the global offset in the corpus, so tasks can write their shards independently.
"""

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mostrador.llm.documents import document_bytes, document_id
from mostrador.llm.outputs import unique_file_name, create_output_folder
from mostrador.operators.ordering import running_totals
from mostrador.sources.folders import SharedPath
from mostrador.sources.scratch import Scratch
from mostrador.sources.workers import create_file, map_rows, open_file

_MANIFEST = "manifest"
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 48
_PUNCTUATION = b'!"#$%&)*,-.:;?]}'

# A tokenizer that supports word-by-word encoding must produce the same ids for this text in both modes.
_PROBE_TEXT = "It's  one\ttest,\n with 2 ÉÑ ends. \u0301x ".encode() + b" ".join(
    b"a%c" % mark for mark in _PUNCTUATION
)


@dataclass(frozen=True)
class TokenizerConfig:
    """Tokenizer settings: the path to a ``tokenizers`` JSON file and the end-of-document token id.

    ``by_word`` encodes each distinct word once and caches the result, which is many times faster. It
    requires a tokenizer that discards whitespace and never merges across it or between a letter and
    trailing punctuation. Tokenizers that fail a probe for this are rejected. A special token appearing
    literally in a document maps to its special id, unless ``specials_as_text`` encodes it as plain text.
    """

    tokenizer_path: str
    end_id: int
    by_word: bool = False
    specials_as_text: bool = False


class _WordCache(dict):
    """Size-bounded cache of encoded words, populated on first lookup."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and stem[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(_REMEMBERED_WORDS // 4):
                self.popitem()
        token_ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids


class _Encoder:
    """Encode UTF-8 text as packed token ids, using uint16 if every id fits and uint32 otherwise."""

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int,
        by_word: bool,
        specials_as_text: bool = False,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self.dtype = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        self._known = _WordCache(self._whole)
        self._encode = self._by_word if by_word else self._whole
        if self._encode(_PROBE_TEXT) != self._whole(_PROBE_TEXT):
            raise ValueError(
                "this tokenizer's ids depend on white space, so it cannot go word by word"
            )

    def _whole(self, text: bytes) -> bytes:
        token_ids = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        return np.array(token_ids, self.dtype).tobytes()

    def _by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._known.__getitem__, text.split()))

    def document(self, text: bytes) -> bytes:
        return self._encode(text) + self._end


# Reuse the encoder and its word cache across tasks in the same worker process.
_get_encoder = lru_cache(maxsize=1)(_Encoder)


def _write_shards(
    folder: str, settings: tuple, shard_tokens: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    encoder = _get_encoder(*settings)
    encoded_docs = ((doc_id, encoder.document(text)) for doc_id, text in rows)
    for shard_index, first_doc in zip(count(), encoded_docs):
        shard = unique_file_name(shard_index)
        offsets = array("Q", [0])
        doc_ids = array("q")
        with create_file(f"{folder}/{shard}.tokens") as file:
            for doc_id, token_ids in chain([first_doc], encoded_docs):
                file.write(token_ids)
                offsets.append(offsets[-1] + len(token_ids) // encoder.dtype.itemsize)
                if doc_id is not None:
                    doc_ids.append(doc_id)
                if offsets[-1] >= shard_tokens:
                    break
        for suffix, values in (
            ("offsets", np.array(offsets, "<u8")),
            ("ids", np.array(doc_ids, "<i8")),
        ):
            with create_file(f"{folder}/{shard}.{suffix}") as file:
                file.write(values.tobytes())
        yield shard, encoder.dtype.itemsize, len(offsets) - 1, offsets[-1]


def write_token_files(
    docs: DataFrame, folder: str, encoding: TokenizerConfig, shard_tokens: int = 1 << 26
) -> DataFrame:
    """Tokenize documents into an empty or new ``folder`` in ascending ``doc_id`` order, and return the manifest.

    The end id is the only special token added, and the only token for null or empty text. Duplicate
    rows are all written. Different texts with the same id are ordered by hash, and null ids sort last.
    A shard is closed after the document that brings it to at least ``shard_tokens`` tokens.
    """
    spark = docs.sparkSession
    tokenizer_json = SharedPath(spark, encoding.tokenizer_path).read_text()
    settings = (
        tokenizer_json,
        encoding.end_id,
        encoding.by_word,
        encoding.specials_as_text,
    )
    _get_encoder(*settings)
    folder = create_output_folder(spark, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), "tie"]
    sorted_docs = (
        docs.select(document_id(), document_bytes())
        .withColumn("tie", F.xxhash64("data"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = map_rows(
        sorted_docs.drop("tie"),
        partial(_write_shards, folder, settings, shard_tokens),
        "shard string, token_bytes int, n_documents long, n_tokens long",
    )
    with Scratch(spark) as scratch:
        with_totals = running_totals(
            scratch.keep(shards), [], ["shard"], {"through": F.col("n_tokens")}
        )
        manifest = with_totals.select(
            *shards.columns, (F.col("through") - F.col("n_tokens")).alias("base")
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST}")
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def _read_shards(folder: str, packed: bool, shards: Iterator[tuple]) -> Iterator[tuple]:
    for shard, token_bytes, base_offset in shards:
        with open_file(f"{folder}/{shard}.offsets") as file:
            offsets = np.frombuffer(file.read_buffer(), "<u8")
        with open_file(f"{folder}/{shard}.ids") as file:
            doc_ids = np.frombuffer(file.read_buffer(), "<i8")
        with open_file(f"{folder}/{shard}.tokens") as file:
            tokens = np.frombuffer(file.read_buffer(), f"<u{token_bytes}")
        if len(tokens) != offsets[-1]:
            raise ValueError(
                f"{shard} has {len(tokens)} tokens, but its offsets end at {offsets[-1]}"
            )
        for doc_index in range(len(offsets) - 1):
            token_ids = tokens[offsets[doc_index] : offsets[doc_index + 1]]
            doc_id = int(doc_ids[doc_index]) if doc_index < len(doc_ids) else None
            output_ids = (
                token_ids.astype("<u4").tobytes()
                if packed
                else token_ids.astype(np.int64)
            )
            yield doc_id, base_offset + int(offsets[doc_index]), len(
                token_ids
            ), output_ids


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed`` is set.
    """
    folder = SharedPath(spark, folder).uri()
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").select(
        "shard", "token_bytes", "base"
    )
    return map_rows(
        manifest.repartitionByRange(max(manifest.count(), 1), "shard"),
        partial(_read_shards, folder, packed),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}",
    )
