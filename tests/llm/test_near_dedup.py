import random
from itertools import combinations

import numpy as np
import pytest

from mostrador.llm import near_dedup
from mostrador.llm.minhash import CirculantMinHash, shingle_hashes
from mostrador.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    read_input_rows,
    generate_text,
    has_same_rows,
)


def brute_force(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
            - {()}
        )
    labels = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        small, large = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if small and labels[left] != labels[right] and 5 * len(small) >= 4 * len(large):
            overlap = len(small & large)
            if 5 * overlap >= 4 * (len(small) + len(large) - overlap):
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label)
        for row, label in zip(rows, labels, strict=True)
        if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels, strict=True)
    ]


def apply_edits(seed, text, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


STORY = generate_text("story", 400).split()
ROWS = [
    *EDGE_CASE_ROWS,
    # A transitive chain: only adjacent documents meet the similarity threshold.
    *((100 - step, " ".join(STORY[8 * step : 8 * step + 100])) for step in range(30)),
    # Sharing 8 of 10 bigrams meets the Jaccard threshold exactly; 7 of 9 falls below it.
    *[
        (1, generate_text(1, 11)),
        (2, generate_text(1, 9)),
        (3, generate_text(2, 10)),
        (4, generate_text(2, 8)),
        (None, generate_text(1, 11).upper()),
    ],
    *[(5, "SOLITARY\n"), (6, "É"), (7, "é"), (8, "a b a b a b"), (9, "b a b")],
    *((1000 + i, generate_text("hot", 30)) for i in range(300)),
]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs sent for verification at each step."""
    counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, *args):
        counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    return counts


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash()
    estimates = []
    for seed in range(50):
        words = [f"{seed}-{i}" for i in range(100)]
        texts = [" ".join(part).encode() for part in (words[:90], words[10:])]
        left, right = (minhash.signature(shingle_hashes(text, 1)) for text in texts)
        estimates.append(np.mean(left == right))
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.025
    )
    assert minhash.miss_probability(0.8) < 1 / 3_000_000


def test_chains_duplicates_and_edge_cases_match_brute_force(spread_spark):
    assert has_same_rows(
        find_near_duplicates(documents(spread_spark, ROWS), SimilarityConfig(2)),
        brute_force(ROWS, 2),
    )


def test_sample_corpus_matches_brute_force(spark, data_root):
    rows = read_input_rows(data_root, "documents", "doc_id", "text")
    assert has_same_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(2)),
        brute_force(rows, 2),
    )


def test_finds_non_pivot_matches_without_comparing_all_pairs(spark, compared):
    # Single-row bands put the variants in shared LSH buckets, but each only matches its own one-edit copy.
    variants = [apply_edits(i, generate_text("family", 200), 14) for i in range(100)]
    rows = list(
        enumerate(
            variants + [apply_edits(-1 - n, text, 1) for n, text in enumerate(variants)]
        )
    )
    result_df = find_near_duplicates(
        documents(spark, rows),
        SimilarityConfig(2, minhash=CirculantMinHash(bands=4, rows=1)),
    )
    assert has_same_rows(result_df, brute_force(rows, 2))
    assert 0 < compared[1] and sum(compared) < 5 * len(rows)


def test_large_near_duplicate_cluster_requires_few_comparisons(spark, compared):
    rows = [
        (i, apply_edits(i, generate_text("original", 150), i % 5)) for i in range(1500)
    ]
    result_df = find_near_duplicates(documents(spark, rows), SimilarityConfig(2))
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(compared) < 20 * len(rows)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(docs)
    expected = [row[:1] for row in brute_force(ROWS, 5) if row[0] == row[2]]
    expected.remove((9005,))
    assert deduped_df.columns == docs.columns and has_same_rows(
        deduped_df.select("doc_id"), expected
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
