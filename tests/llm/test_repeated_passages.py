import os.path
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from mostrador.llm import repeated_passages
from mostrador.llm.bwt import BurrowsWheelerIndex, bounded_lcp_array, build_suffix_array
from mostrador.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_text,
    has_same_rows,
    find_true_runs,
)


def brute_force(rows, length=200):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        spans = [
            Row(start=start, end=end)
            for start, end in find_true_runs(duplicate_mask.tolist())
        ]
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=30),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_bounded_lcp_array_matches_brute_force(symbols, repeats, bound):
    text = np.array(symbols * repeats, np.uint8)
    suffix_array = build_suffix_array(text, bound)
    rotations = [
        np.resize(np.roll(text, -start), bound).tobytes() for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        0,
        *(
            len(os.path.commonprefix(pair))
            for pair in zip(rotations, rotations[1:], strict=False)
        ),
    ]
    assert (
        bounded_lcp_array(BurrowsWheelerIndex(text[suffix_array - 1]), bound).tolist()
        == expected
    )


def test_injected_passages_and_edge_cases_match_brute_force(spread_spark):
    passage = generate_text("passage", 200)
    long_text = generate_text("long", 40_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"A{passage[:200]}B"),
        (2, f"C{passage[:200]}D{passage[300:499]}E"),
        (3, f"F{passage[300:499]}G"),
        (4, f"{passage[500:800]} and again {passage[500:800]}"),
        (5, "ab" * 101),
        (6, "q" * 200),
        (7, f"é{passage[800:1100]}á"),
        (8, f"©{passage[800:1100]}à"),
        (9, long_text[32_000:34_000]),
        *[
            (10, generate_text(7, 40)[:100]),
            (11, generate_text(7, 40)[100:200]),
            (12, generate_text(7, 40)[:200]),
        ],
    ]
    assert has_same_rows(
        remove_repeated_passages(documents(spread_spark, rows)), brute_force(rows)
    )


@pytest.mark.parametrize(("length", "block_bytes"), [(1, 1000), (12, 40), (50, 2000)])
def test_splitting_skewed_buckets_does_not_change_result(spark, length, block_bytes):
    rng = random.Random(length)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 60)))

    rows = [
        (
            n,
            f"{generate_noise()}{generate_text('hot', 7)}{generate_noise()}{'=' * rng.randint(0, 70)}",
        )
        for n in range(200)
    ]
    rows.append((-1, "aXbYZ"))
    result_df = remove_repeated_passages(documents(spark, rows), length, block_bytes)
    assert has_same_rows(result_df, brute_force(rows, length))


def test_frequent_and_periodic_passages_are_not_split_into_single_windows(
    spark, monkeypatch
):
    region_counts = []
    original_regions = repeated_passages._regions

    def regions_spy(*args):
        region_counts.append((regions_df := original_regions(*args)).count())
        return regions_df

    monkeypatch.setattr(repeated_passages, "_regions", regions_spy)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {generate_text('hot', 60)} {generate_text(f'after {n}', 30)}",
        )
        for n in range(1500)
    ]
    rows += [(-n, "the " * (200 + n)) for n in range(1, 200)]
    assert has_same_rows(
        remove_repeated_passages(documents(spark, rows), block_bytes=100_000),
        brute_force(rows),
    )
    assert len(region_counts) == 2 and sum(region_counts) < 20 * len(rows)


def test_sample_corpus_matches_brute_force(spark, data_root):
    rows = read_input_rows(data_root, "documents", "doc_id", "text")
    assert has_same_rows(
        remove_repeated_passages(documents(spark, rows)), brute_force(rows)
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
