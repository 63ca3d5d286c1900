"""Tests for the generic operators against plain Python references, covering nulls, duplicates and key skew."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from mostrador.functions.parsing import parse_integer
from mostrador.operators import bloom, columns, merge, ordering
from mostrador.operators.components import connected_components
from mostrador.operators.cooccurrence import frequent_pairs
from mostrador.operators.dedup import latest_per_key, first_per_key
from mostrador.operators.joins import (
    null_safe_join,
    matching,
    anti_join,
    salted_join,
    adaptive_skew_join,
)
from mostrador.operators.keys import assign_surrogate_keys
from mostrador.sources.scratch import Scratch
from tests.brute_force import find_connected_components
from tests.helpers import make_df, collect_sorted_rows, make_session

KEY_VALUE_SCHEMA = "key bigint, value string"


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_columns_are_renamed_added_and_unioned_by_name(spark):
    renamed_df = columns.snake_case_columns(
        make_df(spark, [("1", "a")], "VentaID string, soloAqui string")
    )
    padded_df = columns.ensure_columns(
        make_df(spark, [("2",)], "venta_id string"), {"venta_id": "int", "x": "int"}
    )
    union_df = columns.union_by_name(renamed_df, padded_df, padded_df)
    assert union_df.dtypes == [
        ("venta_id", "string"),
        ("solo_aqui", "string"),
        ("x", "int"),
    ]
    assert collect_sorted_rows(union_df) == [
        ("1", "a", None),
        ("2", None, None),
        ("2", None, None),
    ]


def test_strict_cast_fails_only_on_malformed_values(spark):
    fields = {"value": columns.TypedField("value", parse_integer, ["NaN"])}
    valid_df = make_df(spark, [("7",), (" ",), ("NaN",), (None,)], "value string")
    assert collect_row_counts(columns.cast_columns(valid_df, fields, strict=True)) == {
        (7,): 1,
        (None,): 3,
    }
    malformed_df = make_df(spark, [("5.0",)], "value string")
    assert collect_sorted_rows(columns.cast_columns(malformed_df, fields)) == [(None,)]
    with pytest.raises(SparkRuntimeException, match="malformed value: 5.0"):
        columns.cast_columns(malformed_df, fields, strict=True).collect()


def test_deduplication_sorts_nulls_last_and_breaks_ties_deterministically(spark):
    rows = [
        (1, None, "z"),
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 5, None),
        (1, 2, None),
        (1, 2, "c"),
        (2, None, None),
    ]
    df = make_df(spark, rows, "key int, place int, value string").repartition(3)
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["place"])) == [
        (1, 5, "b"),
        (2, None, None),
    ]
    assert collect_sorted_rows(first_per_key(df, ["key"], ["place"])) == [
        (1, 2, "c"),
        (2, None, None),
    ]


def test_null_keys_match_only_in_null_safe_join(spread_spark):
    left_df = make_df(spread_spark, [(1, "a"), (2, "b"), (None, "n")], KEY_VALUE_SCHEMA)
    right_df = make_df(
        spread_spark, [(1, "x"), (1, "y"), (None, "m")], "key bigint, other string"
    )
    assert collect_sorted_rows(adaptive_skew_join(left_df, right_df, ["key"])) == [
        (1, "a", "x"),
        (1, "a", "y"),
    ]
    assert collect_sorted_rows(null_safe_join(left_df, right_df, ["key"])) == [
        (1, "a", "x"),
        (1, "a", "y"),
        (None, "n", "m"),
    ]
    assert collect_sorted_rows(matching(left_df, right_df, ["key"])) == [(1, "a")]
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"])) == [
        (2, "b"),
        (None, "n"),
    ]


def test_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="key is int"):
        adaptive_skew_join(
            make_df(spark, [(1,)], "key int"),
            make_df(spark, [(1,)], "key bigint"),
            ["key"],
        )


_KEYS = st.none() | st.integers(0, 4)
_VALUES = st.sampled_from([None, "a", "b"])


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.tuples(_KEYS, _VALUES), max_size=12), st.dictionaries(_KEYS, _VALUES)
)
def test_upserts_follow_sql_merge_semantics(spark, target, source):
    matched_keys = {key for key, _ in target} & source.keys() - {None}
    expected = Counter(
        (key, source[key] if key in matched_keys else value) for key, value in target
    )
    expected += Counter(row for row in source.items() if row[0] not in matched_keys)
    target_df = make_df(spark, target, KEY_VALUE_SCHEMA)
    source_df = make_df(spark, source.items(), KEY_VALUE_SCHEMA)
    assert (
        collect_row_counts(merge.upsert_all(target_df, source_df, ["key"])) == expected
    )
    assert (
        collect_row_counts(
            merge.upsert_columns(target_df, source_df, ["key"], ["value"])
        )
        == expected
    )


@pytest.mark.parametrize("copies", [10_001, 10_002, 25_000])
def test_upsert_updates_every_row_of_hot_key(spark, copies):
    target_df = spark.range(copies).select(
        F.lit(1).cast("bigint").alias("key"), F.lit("old").alias("value")
    )
    merged_df = merge.upsert_all(
        target_df, make_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), ["key"]
    )
    assert collect_sorted_rows(merged_df.groupBy("key", "value").count()) == [
        (1, "new", copies)
    ]


def test_partial_upsert_preserves_other_columns(spark):
    target_df = make_df(
        spark, [(1, "old", 10), (2, "old", 20)], f"{KEY_VALUE_SCHEMA}, id int"
    )
    source_df = make_df(spark, [(1, None), (3, "new")], KEY_VALUE_SCHEMA)
    merged_df = merge.upsert_columns(
        target_df,
        source_df,
        ["key"],
        ["value"],
        lambda inserts_df: inserts_df.withColumn("id", F.lit(0)),
    )
    assert collect_sorted_rows(merged_df) == [
        (1, None, 10),
        (2, "old", 20),
        (3, "new", 0),
    ]


def test_upsert_rejects_duplicate_source_keys(spark):
    with pytest.raises(merge.DuplicateKeyError, match="'key': 1"):
        merge.upsert_all(
            make_df(spark, [], KEY_VALUE_SCHEMA),
            make_df(spark, [(1, "a"), (1, "b")], KEY_VALUE_SCHEMA),
            ["key"],
        )


def test_split_key_conflicts_deduplicates_and_separates_conflicts(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (2, None),
        (None, "x"),
        (None, "x"),
        (None, "y"),
    ]
    with Scratch(spark) as scratch:
        mergeable_df, conflicts_df = merge.split_key_conflicts(
            make_df(spark, rows, KEY_VALUE_SCHEMA), ["key"], scratch
        )
        assert collect_sorted_rows(mergeable_df) == [(1, "a"), (None, "x"), (None, "y")]
        assert collect_sorted_rows(conflicts_df) == [(2, "a"), (2, None)]


def test_fast_path_requires_unique_keys_in_source_and_target(spread_spark):
    target = [
        (1, "old"),
        (2, "old"),
        (2, "old"),
        (3, "unsent"),
        (4, "old"),
        (None, "old"),
    ]
    source = [
        (1, "new"),
        (2, "new"),
        (4, "new"),
        (4, "new"),
        (5, "added"),
        (None, "new"),
    ]
    with Scratch(spread_spark) as scratch:
        fast_path_df, remaining_target_df, remaining_source_df = (
            merge.split_fast_path_rows(
                make_df(spread_spark, target, KEY_VALUE_SCHEMA),
                make_df(spread_spark, source, KEY_VALUE_SCHEMA),
                ["key"],
                scratch,
            )
        )
        assert collect_sorted_rows(fast_path_df) == [(1, "new"), (5, "added")]
        assert collect_sorted_rows(remaining_target_df) == target[1:]
        assert collect_sorted_rows(remaining_source_df) == [
            (2, "new"),
            (4, "new"),
            (4, "new"),
            (None, "new"),
        ]


def test_surrogate_keys_are_contiguous_after_max_id_and_independent_of_partitioning(
    spread_spark,
):
    names_df = make_df(
        spread_spark,
        [(f"p{number}",) for number in range(2000)] + [("",)],
        "name string",
    )
    existing_df = make_df(spread_spark, [(5,), (2**33,)], "id bigint")
    single_partition_ids, multi_partition_ids = (
        dict(
            assign_surrogate_keys(
                names_df.repartition(num_partitions), "name", "id", existing_df
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_ids == multi_partition_ids
    assert sorted(single_partition_ids.values()) == list(range(2**33 + 1, 2**33 + 2002))


def _generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate (group, unique position, amount) rows. About half share a hot key, and one group key is null."""
    rng = random.Random(seed)
    groups = ["hot", "hot", "hot", "a", "b", None]
    return [
        (rng.choice(groups), position, rng.randrange(-3, 9))
        for position in rng.sample(range(900), 400)
    ]


SKEWED_SCHEMA = "group string, place int, amount int"


def test_running_totals_accumulate_across_blocks(spread_spark):
    rows = _generate_skewed_rows(1)
    totals_df = ordering.running_totals(
        make_df(spread_spark, rows, SKEWED_SCHEMA),
        ["group"],
        [F.desc("place")],
        {"sum": F.col("amount")},
    )
    assert collect_row_counts(totals_df.select("place", "sum", "sum_total")) == Counter(
        (
            position,
            sum(amount for g, p, amount in rows if g == group and p >= position),
            sum(amount for g, _, amount in rows if g == group),
        )
        for group, position, _ in rows
    )


def test_previous_row_lookup_crosses_block_boundaries(spread_spark):
    rows = _generate_skewed_rows(2)
    lagged_df = ordering.with_previous_row(
        make_df(spread_spark, rows, SKEWED_SCHEMA), ["group"], ["place"]
    )
    assert dict(lagged_df.select("place", "previous.place").collect()) == {
        position: max(
            (p for g, p, _ in rows if g == group and p < position), default=None
        )
        for group, position, _ in rows
    }


def test_ties_share_a_rank(spread_spark):
    rows = _generate_skewed_rows(3)
    ranked_df = ordering.rank_descending(
        make_df(spread_spark, rows, SKEWED_SCHEMA), ["group"], "amount", "rank"
    )
    assert dict(ranked_df.select("place", "rank").collect()) == {
        position: 1 + sum(g == group and a > amount for g, _, a in rows)
        for group, position, amount in rows
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (5, 5),
        (7, 6),
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(130)]
    actual = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, edges, "a bigint, b bigint")
    ).collect():
        actual[component].add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, actual.values())) == set(expected.values())


@pytest.mark.parametrize(
    ("min_baskets", "chunk_size"), [(1, 4), (2, 4), (3, 4), (3, 64)]
)
def test_frequent_pairs_are_exact_for_any_basket_size(spark, min_baskets, chunk_size):
    rng = random.Random(5)
    baskets = [
        range(90),
        range(0, 90, 2),
        *(rng.sample(range(95), rng.choice([1, 3, 20])) for _ in range(60)),
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = frequent_pairs(
        make_df(spark, basket_items, "basket int, item int"), min_baskets, chunk_size
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, how):
    left_df = spread_spark.range(6000).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 500, 7))")
    )
    right_df = spread_spark.range(600).selectExpr("id % 300 AS key", "id AS value")
    actual_df = salted_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_salted_join_distributes_hot_key_across_partitions(spread_spark):
    left_df = spread_spark.range(20_000).withColumn("key", F.lit(0).cast("long"))
    joined_df = salted_join(left_df, spread_spark.range(3).toDF("key"), ["key"])
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 7000
    )


def test_salted_join_preserves_unhashable_columns(spark):
    left_df = spark.range(500).selectExpr(
        "0L AS key",
        "id AS `a.b`",
        "named_struct('tags', map('n', id)) AS nested",
        "parse_json('[1]') AS json",
    )
    joined_df = salted_join(left_df, spark.range(3).toDF("key"), ["key"])
    assert (
        joined_df.columns == left_df.columns
        and joined_df.filter("nested.tags.n = `a.b`").count() == 500
    )


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(1 << 23, 5500), (256, 25_000), (8, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(50_000)
    lookup_df = spark.range(0, 50_000, 10).withColumn("found", F.lit(1))
    candidates_df = bloom.BloomFilter(lookup_df.select("id")).candidates(df, "id")
    assert (
        candidates_df.filter("id % 10 = 0").count() == 5000
        and candidates_df.count() <= most_passing
    )
    assert bloom.sparse_join(df, lookup_df, "id").agg(
        F.count("*"), F.sum("found")
    ).first() == (50_000, 5000)


def test_session_config_limits_bloom_filter_size(spark):
    def count_candidates(max_size_mb: str) -> int:
        session = make_session(spark, {bloom.MAX_SIZE_CONF_KEY: max_size_mb})
        return (
            bloom.BloomFilter(session.range(10), count=4_000_000)
            .candidates(session.range(1000), "id")
            .count()
        )

    assert (count_candidates("1"), count_candidates("2")) == (1000, 10)
    with pytest.raises(ValueError, match="power of two"):
        count_candidates("3")
