"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.operators.bloom import BloomFilter
from mostrador.operators.joins import adaptive_skew_join
from mostrador.sources.scratch import materialize

CHUNK_SIZE = 64


def _pairs_in_chunks(basket_items: DataFrame) -> DataFrame:
    """Generate all item pairs ``a`` < ``b`` per basket, in chunks to spread large baskets across tasks."""
    chunks = basket_items.groupBy(
        "basket",
        "chunk_count",
        F.pmod(F.xxhash64("item"), "chunk_count").alias("chunk"),
    )
    chunks = chunks.agg(F.array_sort(F.collect_list("item")).alias("items"))
    within_chunk_pairs = chunks.select(
        "items", F.posexplode("items").alias("position", "a")
    ).select(
        "a",
        F.explode(F.slice("items", F.col("position") + 2, F.size("items"))).alias("b"),
    )
    large_basket_chunks = chunks.filter(F.col("chunk_count") > 1)
    replicated_chunks = large_basket_chunks.filter(F.col("chunk") > 0).select(
        "basket",
        F.col("items").alias("other_items"),
        F.explode(F.sequence(F.lit(0), F.col("chunk") - 1)).alias("chunk"),
    )
    cross_chunk_pairs = (
        adaptive_skew_join(replicated_chunks, large_basket_chunks, ["basket", "chunk"])
        .select("other_items", F.explode("items").alias("one"))
        .select("one", F.explode("other_items").alias("other"))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
    )
    return within_chunk_pairs.union(cross_chunk_pairs)


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return pairs ``a`` < ``b`` found in at least ``min_baskets`` baskets, with the count as ``baskets``.

    ``basket_items`` must have one row per ``basket`` and ``item``, and should be materialized.

    Baskets of up to ``chunk_size`` items generate their pairs directly. Larger ones go through a
    prefix filter (Chaudhuri, Ganti and Kaushik, 2006): each item's ``min_baskets - 1`` largest
    baskets form its suffix and are excluded from pair generation. A frequent pair is still
    generated by its smallest shared basket, and suffix baskets are then checked only for these
    candidate pairs. A catch-all basket with a large share of the items thus generates no pairs
    itself, but is still fully counted.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        adaptive_skew_join(
            basket_items, basket_sizes.filter(F.col("size") > chunk_size), ["basket"]
        )
    )
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    suffix_entries = materialize(
        large_baskets.withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_baskets)
        .select("basket", "item")
    )
    small_baskets = adaptive_skew_join(
        basket_items, large_baskets.select("basket").distinct(), ["basket"], "left_anti"
    )
    prefix_entries = adaptive_skew_join(
        large_baskets, suffix_entries, ["basket", "item"], "left_anti"
    )
    chunked_entries = small_baskets.select(
        "basket", "item", F.lit(1).alias("chunk_count")
    ).union(prefix_entries.select("basket", "item", F.ceil(F.col("size") / chunk_size)))
    pair_counts = (
        _pairs_in_chunks(chunked_entries)
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    # Materialize a pair below the threshold only if suffix baskets could still make it frequent.
    suffix_filter = BloomFilter(suffix_entries.select("item"))
    pair_counts = suffix_filter.mark(
        suffix_filter.mark(pair_counts, "a", "open_a"), "b", "open_b"
    )
    could_be_frequent = (F.col("baskets") >= min_baskets) | (
        F.col("open_a") & F.col("open_b")
    )
    candidate_pairs = materialize(
        pair_counts.filter(could_be_frequent).drop("open_a", "open_b")
    )

    suffix_baskets = suffix_entries.groupBy("item").agg(
        F.collect_list("basket").alias("from")
    )
    pairs_to_verify = candidate_pairs
    for side in ("a", "b"):
        pairs_to_verify = adaptive_skew_join(
            pairs_to_verify, suffix_baskets.toDF(side, f"from_{side}"), [side]
        )
    lookups = pairs_to_verify.select(
        "a", "b", F.explode(F.array_union("from_a", "from_b")).alias("basket")
    )
    for side in ("a", "b"):
        members = large_baskets.select("basket", F.col("item").alias(side))
        lookups = adaptive_skew_join(lookups, members, ["basket", side], "left_semi")
    return (
        candidate_pairs.unionByName(lookups.select("a", "b", F.lit(1).alias("baskets")))
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
