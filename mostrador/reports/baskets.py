"""Market basket analysis, treating each invoice as a basket."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import has_text
from mostrador.operators.cooccurrence import frequent_pairs
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema


def product_pairs(star: StarSchema, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_baskets`` invoices, with confidence and lift.

    Products below that threshold cannot form a frequent pair and are pruned first. The rest are paired
    by numeric ID, because product names can be a thousand characters long.
    """
    basket_items = materialize(star.combinations("factura", "producto"))
    total_baskets = basket_items.select(F.count_distinct("factura")).scalar()
    frequent_products = (
        basket_items.groupBy("producto").count().filter(F.col("count") >= min_baskets)
    )
    items = materialize(
        frequent_products.withColumn("item", F.monotonically_increasing_id())
    )
    encoded = salted_join(basket_items, items, ["producto"], sizes=items).select(
        F.col("factura").alias("basket"), "item"
    )
    pairs = frequent_pairs(materialize(encoded), min_baskets).withColumnRenamed(
        "baskets", "pair_baskets"
    )
    for side in ("a", "b"):
        item_lookup = items.select("item", F.struct("producto", "count")).toDF(
            side, f"named_{side}"
        )
        pairs = adaptive_skew_join(pairs, item_lookup, [side])
    for side, selector in (("a", F.least), ("b", F.greatest)):
        product = selector("named_a", "named_b")
        pairs = pairs.withColumns(
            {
                f"product_{side}": product["producto"],
                f"baskets_{side}": product["count"],
            }
        )
    pair_count = F.col("pair_baskets").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        (pair_count / F.col("baskets_a")).alias("confidence"),
        (
            pair_count
            * total_baskets
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )


def frequent_subcategory_sets(
    star: StarSchema, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Mine frequent subcategory itemsets of any size with parallel FP-growth.

    Subcategories are deduplicated per invoice, so baskets stay small regardless of the line count.
    """
    baskets = materialize(
        star.combinations("factura", "subcategoria")
        .filter(has_text("subcategoria"))
        .groupBy("factura")
        .agg(F.collect_set("subcategoria").alias("items"))
        .select("items")
    )
    total_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(total_baskets * min_support))
    if total_baskets < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("bigint"))
    else:
        # Subtract 0.5 so that FPGrowth rounds its support threshold up to exactly min_count.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / total_baskets)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        F.array_join(F.array_sort("items"), "|").alias("itemset"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("basket_count"),
        F.try_divide("freq", F.lit(total_baskets)).alias("support"),
    )
