import os
import random
import string
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from mostrador.llm import token_files
from mostrador.llm.jobs import token_ids
from mostrador.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_text,
    has_same_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (5, "it 's it's ΟΔΟΣ e ́ é a<|endoftext|>b \x1c x\x85y 12,5"),
    (
        6,
        "it's. it'. é! a.. a., a'' (a) <|endoftext|>. <|endoftext?|> 5% -a- a/b; ... a\u0301!",
    ),
    *((400 - i, generate_text(i, 30)) for i in range(200)),
]


def tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "end_id", "by_word", "token_bytes"),
    [("word_bpe_49k.json", 2, True, 2), ("byte_bpe_50k.json", 70_000, False, 4)],
)
def test_token_ids_round_trip_in_document_order(
    spread_spark, tmp_path, name, end_id, by_word, token_bytes
):
    config = TokenizerConfig(tokenizer_path(name), end_id, by_word)
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        documents(spread_spark, ROWS), str(output_dir), config, shard_tokens=3000
    )
    actual = read_token_files(spread_spark, str(output_dir)).orderBy("start").collect()

    encode = Tokenizer.from_file(config.tokenizer_path).encode
    expected = [
        (doc_id, (*encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in ROWS
    ]
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in ROWS), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0, *(row.n_tokens for row in actual[:-1])]
    ).tolist()

    shards = manifest.orderBy("base").collect()
    memmaps = [
        np.memmap(output_dir / f"{shard.shard}.tokens", f"<u{token_bytes}", "r")
        for shard in shards
    ]
    assert len(shards) > 5 and np.concatenate(memmaps).tolist() == [
        token for row in actual for token in row.ids
    ]


def test_sample_corpus_matches_reference_tokenizer(spark, data_root):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    start = 0
    expected = []
    for doc_id, text in sorted(
        read_input_rows(data_root, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert has_same_rows(token_ids(spark, str(data_root / "sf0.01")), expected)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 20)
    word_encoder, text_encoder = (
        token_files._Encoder(Path(tokenizer_path()).read_text(), 2, by_word)
        for by_word in (True, False)
    )
    text = "".join(
        random.Random(1).choices("aBst1é\u0301  \n" + string.punctuation, k=50_000)
    ).encode()
    assert word_encoder.document(text) == text_encoder.document(text)


@pytest.mark.parametrize("as_text", [False, True])
def test_special_tokens_can_be_encoded_as_plain_text(spark, tmp_path, as_text):
    special_id = Tokenizer.from_file(tokenizer_path()).token_to_id("<|endoftext|>")
    config = TokenizerConfig(
        tokenizer_path(), 2, by_word=True, specials_as_text=as_text
    )
    write_token_files(
        documents(spark, [(1, "one <|endoftext|> two")]), str(tmp_path), config
    )
    assert (special_id in read_token_files(spark, str(tmp_path)).first().ids) != as_text


def test_truncated_token_file_raises_on_read(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "some words")]),
        str(tmp_path),
        TokenizerConfig(tokenizer_path(), 2),
    )
    (shard_path,) = tmp_path.glob("*.tokens")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="offsets end"):
        read_token_files(spark, str(tmp_path)).collect()


def test_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            documents(spark, []),
            str(tmp_path),
            TokenizerConfig(tokenizer_path("byte_bpe_50k.json"), 2, True),
        )


def test_empty_table_writes_no_shards_and_existing_output_is_rejected(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), TokenizerConfig(tokenizer_path(), 2))
    assert (
        write_token_files(*args).collect()
        == read_token_files(spark, str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
