"""Top-N recommendations of products that a customer has not bought yet."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.months import date_literal
from mostrador.functions.retail import WALK_IN_CUSTOMER
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.operators.ordering import running_totals
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema

# Weight of the global popularity prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 8

_PAGE_SIZE = 64
_ALL_PRODUCTS = "all"


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (``shelf``): all products and its own subcategory."""
    subcategory_scope = F.concat(
        F.lit("subcategory:"), F.coalesce("subcategoria", F.lit(""))
    )
    return df.withColumn(
        "shelf", F.explode(F.array(F.lit(_ALL_PRODUCTS), subcategory_scope))
    )


def _rank_by_popularity(products: DataFrame) -> DataFrame:
    """Rank products within each scope by descending buyer count, and add the scope's total buyers."""
    return running_totals(
        _explode_ranking_scopes(products),
        ["shelf"],
        [F.desc("buyers"), "producto"],
        {"place": F.lit(1), "shelf_buyers": F.col("buyers")},
    ).select("shelf", "place", "producto", "buyers", "shelf_buyers_total")


def _paginate_rankings(rankings: DataFrame) -> DataFrame:
    page = F.floor((F.col("place") - 1) / _PAGE_SIZE).alias("page")
    return rankings.groupBy("shelf", page, "shelf_buyers_total").agg(
        F.collect_list(F.struct("place", "producto", "buyers")).alias("products")
    )


def score_candidates(
    history: DataFrame, product_dim: DataFrame, count: int
) -> DataFrame:
    """Return scored candidates that include each customer's top ``count`` unpurchased products.

    ``history`` must have one row per customer and product, and should be materialized. The result
    has ``cliente_id``, ``producto`` and ``score``. It may contain products already purchased, and
    a product may appear a second time with a lower score.

    In the worst case, a customer has already bought the top-ranked products of each subcategory.
    The ``count`` best scores at the following ranks, across all their subcategories, therefore give
    a lower bound, and candidates scoring below it are pruned.
    """
    buyer_counts = history.groupBy("producto").agg(F.count("*").alias("buyers"))
    products = materialize(
        adaptive_skew_join(
            buyer_counts, product_dim.select("producto", "subcategoria"), ["producto"]
        )
    )
    key_counts = products.select("producto", F.col("buyers").alias("count"))
    enriched_history = salted_join(
        history, products.drop("buyers"), ["producto"], sizes=key_counts
    )
    customer_scopes = materialize(
        _explode_ranking_scopes(enriched_history)
        .groupBy("cliente_id", "shelf")
        .agg(F.count("*").alias("owned"))
    )
    rankings = materialize(_rank_by_popularity(products))

    max_rank = F.col("owned") + count
    scope_share = F.col("shelf_buyers_total") / history.count()
    affinity = F.when(F.col("shelf") == _ALL_PRODUCTS, 0).otherwise(
        F.col("owned") / scope_share
    )
    score = F.col("buyers") * (affinity + PRIOR_PURCHASES)
    lower_bound_scores = (
        customer_scopes.filter(F.col("shelf") != _ALL_PRODUCTS)
        .select("shelf", "owned")
        .distinct()
        .withColumn("place", F.explode(F.sequence(F.col("owned") + 1, max_rank)))
        .join(rankings, ["shelf", "place"])
        .groupBy("shelf", "owned")
        .agg(F.collect_list(score).alias("scores"))
    )
    score_threshold = F.get(
        F.sort_array(F.flatten(F.collect_list("scores")), asc=False), count - 1
    )
    required_pages = materialize(
        salted_join(customer_scopes, lower_bound_scores, ["shelf", "owned"], "left")
        .repartition("cliente_id")
        .groupBy("cliente_id")
        .agg(
            F.coalesce(score_threshold, F.lit(0)).alias("least_score"),
            F.collect_list(F.struct("shelf", "owned")).alias("shelves"),
        )
        .select("cliente_id", "least_score", F.inline("shelves"))
        .withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), F.floor((max_rank - 1) / _PAGE_SIZE))),
        )
    )
    return (
        salted_join(required_pages, _paginate_rankings(rankings), ["shelf", "page"])
        .select("*", F.inline("products"))
        .filter((F.col("place") <= max_rank) & (score >= F.col("least_score")))
        .select("cliente_id", "producto", score.alias("score"))
    )


def recommend_products(star: StarSchema, cutoff: date, count: int = 10) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products, based on orders before ``cutoff``.

    A product's score is its buyer count, weighted by the customer's affinity for its subcategory
    relative to all customers. The ranking within a subcategory is thus the same for every customer,
    so the exact top N can be found among the most popular products overall and in the customer's
    own subcategories. Only the candidates from :func:`score_candidates` are shuffled and ranked.
    """
    history = materialize(
        star.combinations("cliente_id", "fecha_orden", "producto")
        .filter(
            (F.col("cliente_id") != WALK_IN_CUSTOMER)
            & (F.col("fecha_orden") < date_literal(cutoff))
        )
        .select("cliente_id", "producto")
        .distinct()
    )
    candidates = score_candidates(history, star.products, count)
    purchased_products = history.select(
        "cliente_id", "producto", F.lit(None).cast("double").alias("score")
    )
    rank_window = Window.partitionBy("cliente_id").orderBy(F.desc("score"), "producto")
    return (
        candidates.union(purchased_products)
        .groupBy("cliente_id", "producto")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.isnull("score")).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .select(
            "cliente_id",
            F.row_number().over(rank_window).alias("recommendation_rank"),
            "producto",
        )
        .filter(F.col("recommendation_rank") <= count)
    )
