import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from mostrador.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    flag_duplicate_candidates,
)
from mostrador.operators import bloom
from tests.helpers import physical_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, has_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (1, "a b"),
        (2, "a  b\n"),
        (3, " a\tb "),
        (None, " a b "),
        (4, "A b"),
        (5, "a b"),
        (6, "😀"),
        (7, "😀 "),
    ],
    *((100 + i, "hot") for i in range(700)),
    *((1000 + i, generate_text(i, 3)) for i in range(500)),
]


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (row[2], min(group)[2], len(group), rank == 0, sha256(text.encode()).digest())
        for text, group in groups.items()
        for rank, row in enumerate(sorted(group))
    ]


def test_duplicate_groups_match_brute_force(spread_spark):
    assert has_same_rows(
        find_exact_duplicates(documents(spread_spark, ROWS)), brute_force(ROWS)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert has_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in brute_force(ROWS) if row[3]]
    )


def test_unique_rows_are_not_shuffled(spread_spark, data_root):
    docs = spread_spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan_above_first_scan, scan = physical_plan(drop_exact_duplicates(docs)).split(
        "FileScan"
    )[:2]
    assert "Exchange" not in plan_above_first_scan and "text#" in scan.splitlines()[0]


def _make_candidate_digests(spark):
    """Return the fraction of rows flagged as candidates, keyed by whether the digest is duplicated.

    The input has 40,000 unique digests, plus others repeated 2 to 300 times to force counter overflow.
    """
    duplicates_df = (
        spark.range(2, 301)
        .select(-F.col("id"), F.explode(F.sequence(F.lit(1), "id")))
        .drop("col")
    )
    digests_df = (
        spark.range(40_000)
        .union(duplicates_df)
        .withColumn("digest", F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    )
    rates_df = (
        flag_duplicate_candidates(digests_df)
        .groupBy(F.col("id") < 0)
        .agg(F.avg(F.col("suspect").cast("int")))
    )
    return dict(rates_df.collect())


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    candidate_rates = _make_candidate_digests(spark)
    assert candidate_rates[True] == 1 and candidate_rates[False] < 0.01


def test_bloom_filter_flags_all_duplicates_at_size_limit(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 256)
    assert _make_candidate_digests(spark)[True] == 1


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
