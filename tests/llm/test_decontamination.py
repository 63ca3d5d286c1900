import math
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import Row

from mostrador.llm import decontamination
from mostrador.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    has_same_rows,
    table,
    find_true_runs,
)

QUESTION = generate_text("question", 14)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper()),
    (3, "Ñandú İstanbul"),
]
BENCHMARK_ITEMS += [(None, "solitary"), (4, None), (5, "?")]
ROWS = [
    *EDGE_CASE_ROWS,
    (
        1,
        f"{generate_text(1, 5)} {QUESTION.title().replace(' ', ', ')}. {generate_text(2, 5)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[4:])),
    (4, "ñandú İstanbul"),
    *((100 + i, f"{QUESTION} {i}") for i in range(300)),
]


def benchmark(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def brute_force(rows, items, config=MatchConfig()):
    def tokenize(text):
        return re.findall(
            r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )

    def is_match(window, candidate):
        width = min(len(window), config.shingle_words)
        matches = [
            window[i : i + width] == candidate[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return sum(matches) >= math.ceil(round(config.containment * len(matches), 6))

    windows = [
        (item_id, item_words[start : start + config.window_words])
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        )
        for start in range(max(len(item_words) - config.window_words + 1, 1))
    ]
    expected = []
    for doc_id, text in rows:
        text, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, window in (pair for pair in windows if set(pair[1]) & set(text)):
            for start in range(len(text) - len(window) + 1):
                if is_match(window, text[start : start + len(window)]):
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        spans = [
            Row(start=start, end=end)
            for start, end in find_true_runs(
                i in matched_positions for i in range(len(text))
            )
        ]
        expected.append(
            (doc_id, len(text), spans, sorted(map(str, matched_ids - {None})))
        )
    return expected


def test_injected_items_and_edge_cases_match_brute_force(spread_spark):
    result_df = find_contamination(
        documents(spread_spark, ROWS), benchmark(spread_spark, BENCHMARK_ITEMS)
    )
    assert has_same_rows(result_df, brute_force(ROWS, BENCHMARK_ITEMS))
    assert result_df.filter("doc_id = 1").first()[1:] == (24, [(5, 19)], ["10", "2"])


@pytest.mark.parametrize(
    "matching", [MatchConfig(6, 3), MatchConfig(7, 2, containment=0.6)]
)
def test_prefix_filter_has_no_false_negatives_when_all_shingles_are_frequent(
    spark, matching
):
    rng = random.Random(5)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(120)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(2, 12)))) for n in range(15)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), matching
    )
    assert has_same_rows(result_df, brute_force(rows, items, matching))


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs.columns
    assert has_same_rows(
        clean_df.select("doc_id"),
        [row[:1] for row in brute_force(ROWS, BENCHMARK_ITEMS) if not row[2]],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert has_same_rows(
        find_contamination(documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])),
        brute_force(EDGE_CASE_ROWS, []),
    )


def test_only_documents_passing_prefix_filter_are_retokenized(spark, monkeypatch):
    doc_counts = []
    original_shingles = decontamination._document_shingles

    def shingles_spy(docs, widths):
        doc_counts.append(docs.count())
        return original_shingles(docs, widths)

    monkeypatch.setattr(decontamination, "_document_shingles", shingles_spy)
    rows = [(-1, QUESTION), *((i, generate_text(i, 30)) for i in range(200))]
    assert has_same_rows(
        find_contamination(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)),
        brute_force(rows, BENCHMARK_ITEMS),
    )
    assert doc_counts == [201, 1]
