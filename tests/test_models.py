"""Model tests, evaluated on held-out data or on synthetic sales with known effects."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mostrador.models import (
    categories,
    customers,
    jobs,
    logistic,
    promotions,
    recommendations,
    shipping,
)
from mostrador.sources.extracts import DataFolder, Extract
from mostrador.star import ExtractStar
from tests.brute_force import area_under_curve
from tests.helpers import (
    assert_same_rows,
    parametrize_job,
    make_extract,
    make_df,
    query_duckdb,
    make_raw_line,
    make_raw_purchase,
    collect_sorted_rows,
    to_tuples,
)


def test_scorer_matches_model_probabilities_after_observing_metrics(spark, monkeypatch):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    fitted_models = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    feature_cols = list("abcdef")
    rng = random.Random(1)
    rows = [
        (
            *(rng.choice([0.0, 0.0, rng.random()]) for _ in feature_cols),
            rng.random() < 0.4,
        )
        for _ in range(60)
    ]
    train_df = make_df(
        spark,
        rows,
        ", ".join(f"{name} double" for name in feature_cols) + ", won boolean",
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    scored_df = logistic.fit_logistic_scorer(train_df, "won", assembler, "chance")(
        train_df
    )
    for features, probability in (
        assembler.transform(scored_df).select("features", "chance").collect()
    ):
        assert probability == pytest.approx(
            fitted_models[0].predictProbability(features)[1]
        )


@parametrize_job(jobs.slow_shipping_model, "given", "large", "awkward")
def test_slow_shipping_model_meets_auc_threshold(job, folder, result, folders):
    recent_purchases_sql = "SELECT venta_id, factura, fecha_orden, dias_envio > 7 FROM p WHERE fecha_orden >= '2025-01-01'"
    expected = query_duckdb(
        folders[folder], recent_purchases_sql, p="silver_purchases_full"
    )
    assert_same_rows(to_tuples(result.drop_columns("slow_probability")), expected)
    scores = to_tuples(result, ["is_slow", "slow_probability"])
    assert all(0 <= probability <= 1 for _, probability in scores)
    if folder != "awkward":
        assert (
            area_under_curve([score for score in scores if score[0] is not None])
            >= 0.75
        )


@parametrize_job(jobs.customer_return_model, "given", "large", "awkward")
def test_customer_return_model_meets_auc_threshold(job, folder, result, folders):
    customer_history_sql = """
        SELECT cliente_id, max(fecha_orden) FILTER (fecha_orden < '2025-01-01') AS last_order,
               count(DISTINCT fecha_orden) FILTER (fecha_orden < '2025-01-01'),
               bool_or(fecha_orden BETWEEN '2025-01-01' AND '2025-06-30')
        FROM p WHERE cliente_id IS NOT NULL GROUP BY ALL HAVING last_order IS NOT NULL
    """
    expected = query_duckdb(
        folders[folder], customer_history_sql, p="silver_purchases_full"
    )
    assert_same_rows(to_tuples(result.drop_columns("return_probability")), expected)
    scores = to_tuples(result, ["came_back", "return_probability"])
    assert all(0 <= probability <= 1 for _, probability in scores)
    if folder != "awkward":
        assert area_under_curve(scores) >= 0.78


@pytest.mark.parametrize(
    ("predict", "hidden", "columns"),
    [
        (
            shipping.predict_slow_shipping,
            ["estado", "fecha_envio"],
            ["venta_id", "slow_probability"],
        ),
        (
            customers.predict_returns,
            ["cliente_code"],
            ["cliente_id", "return_probability"],
        ),
    ],
    ids=["shipping", "returns"],
)
def test_predictions_have_no_target_leakage(spark, folders, predict, hidden, columns):
    raw = DataFolder(spark, folders["given"]).current()
    is_before_cutoff = F.trim("fecha_orden") < "2025"
    masked_df = raw.purchases.withColumns(
        {name: F.when(is_before_cutoff, F.col(name)) for name in hidden}
    )
    baseline_predictions, masked_predictions = (
        predict(ExtractStar(Extract(purchases, raw.lines)), date(2025, 1, 1))
        .select(columns[0], F.round(columns[1], 6))
        .toArrow()
        for purchases in (raw.purchases, masked_df)
    )
    assert_same_rows(to_tuples(baseline_predictions), to_tuples(masked_predictions))


@parametrize_job(jobs.product_category_model, "given", "large", "awkward")
def test_category_model_meets_accuracy_threshold(job, folder, result, folders):
    products = query_duckdb(
        folders[folder], "SELECT producto, categoria FROM p", p="product_catalog"
    )
    expected = [
        (name, "held_out" if category else "unlabelled", category)
        for name, category in products
        if not category or len(name) % 5 == 0
    ]
    assert_same_rows(to_tuples(result.drop_columns("predicted_categoria")), expected)
    labels = {category for name, category in products if category and len(name) % 5}
    assert set(result["predicted_categoria"].to_pylist()) <= labels
    is_correct = [
        category == predicted
        for _, split, category, predicted in to_tuples(result)
        if split == "held_out"
    ]
    assert np.mean(is_correct) >= {"given": 0.6, "large": 0.8, "awkward": 0}[folder]


@parametrize_job(jobs.customer_segments, "given", "large", "awkward")
def test_segments_have_low_within_cluster_variance(job, folder, result, folders):
    rfm_sql = "SELECT cliente_id, recency_days, frequency, monetary FROM c"
    assert_same_rows(
        to_tuples(result.drop_columns("segment")),
        query_duckdb(folders[folder], rfm_sql, c="customer_rfm_scores"),
    )
    features = np.log1p(
        np.maximum(to_tuples(result, ["recency_days", "frequency", "monetary"]), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = result["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.4 * (features**2).sum()
    )


@parametrize_job(jobs.product_recommendations, "given", "large", "awkward")
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    job, folder, result, folders
):
    purchases_sql = """
        SELECT DISTINCT cliente_id, producto, fecha_orden < '2025-01-01'
        FROM fact WHERE cliente_id <> 1 AND fecha_orden IS NOT NULL
    """
    purchase_history = defaultdict(set)
    holdout_pairs = set()
    for customer, product, is_before_cutoff in query_duckdb(
        folders[folder], purchases_sql, fact="named_fact"
    ):
        if is_before_cutoff:
            purchase_history[customer].add(product)
        else:
            holdout_pairs.add((customer, product))
    buyer_counts = Counter(
        product for products in purchase_history.values() for product in products
    )
    recommended = defaultdict(dict)
    for customer, rank, product in to_tuples(result):
        recommended[customer][product] = rank
    assert recommended.keys() == purchase_history.keys()
    for customer, ranks in recommended.items():
        assert sorted(ranks.values()) == list(
            range(1, min(10, len(buyer_counts) - len(purchase_history[customer])) + 1)
        )
        assert all(
            product in buyer_counts and product not in purchase_history[customer]
            for product in ranks
        )

    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_pairs = {
        (customer, product)
        for customer, purchased in purchase_history.items()
        for product in [
            product
            for product in best_sellers[: len(purchased) + 10]
            if product not in purchased
        ][:10]
    }
    if folder != "awkward":
        assert len(
            holdout_pairs & set(to_tuples(result, ["cliente_id", "producto"]))
        ) > len(holdout_pairs & baseline_pairs)


@parametrize_job(jobs.category_demand_forecast, "large", "awkward")
def test_demand_forecast_error_is_within_tolerance(job, folder, result, folders):
    actual_units_sql = """
        , sales AS (FROM fact JOIN products USING (producto) WHERE unidades > 0 AND categoria <> '')
        SELECT categoria, month, coalesce(sum(unidades) FILTER (periodo = month), 0)
        FROM sales, unnest([DATE '2025-04-01', DATE '2025-05-01', DATE '2025-06-01']) AS months(month)
        GROUP BY ALL HAVING min(periodo) < '2025-04-01'
    """
    expected = query_duckdb(
        folders[folder], actual_units_sql, fact="named_fact", products="product_catalog"
    )
    assert_same_rows(to_tuples(result.drop_columns("forecast_units")), expected)
    actual, forecast = np.array(to_tuples(result, ["actual_units", "forecast_units"])).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if folder != "awkward":
        assert np.abs(forecast - actual).sum() <= 0.2 * actual.sum()


def test_uplift_recovers_known_effects_net_of_seasonality_and_cannibalization(spark):
    """Baseline sales double in December. Promotion 1 adds three lamps and cannibalizes one mug; 2 has no effect."""
    invoices = [
        ("2024-11-05", None, 1, 2),
        ("2024-12-05", None, 2, 4),
        ("2024-12-06", "1", 5, 3),
        ("2024-12-07", "2", 2, 4),
    ] * 300
    purchases = [
        make_raw_purchase(factura=f"F{n}", fecha_orden=order_date)
        for n, (order_date, *_) in enumerate(invoices)
    ]
    lines = [
        make_raw_line(
            factura=f"F{n}",
            producto=name,
            unidades=f"{units}",
            precio_unitario=price,
            oferta_id=offer_id,
        )
        for n, (_, promotion_id, lamp_units, mug_units) in enumerate(invoices)
        for name, units, price, offer_id in (
            ("Lamp", lamp_units, "10", promotion_id),
            ("Mug", mug_units, "4", None),
        )
    ]
    uplift_df = promotions.promotion_uplift(
        ExtractStar(make_extract(spark, purchases, lines))
    )
    effective, ineffective = uplift_df.orderBy("oferta_id").collect()
    assert effective.extra_units == pytest.approx(3 * 300, rel=0.03)
    assert effective.displaced_sales == pytest.approx(4 * 300, rel=0.05)
    assert effective.net_uplift == pytest.approx((30 - 4) * 300, rel=0.03)
    assert abs(ineffective.net_uplift) < 0.01 * ineffective.promoted_sales


def test_uplift_accounts_for_all_lines_of_every_promotion(spark):
    """Promotion 1 is 80% off, with one decimal point error. Products in 2 and 3 have no regular sales. 4 is a return."""
    sales = [("Lamp", "Home", "1", "10", None)] * 20 + [
        ("Lamp", "Home", "8", "2", "1")
    ] * 9
    sales += [
        ("Lamp", "Home", "8", "200", "1"),
        ("Vase", "Home", "3", "10", "2"),
        ("Kite", "Toys", "1", "7", "3"),
    ]
    sales += [("Lamp", "Home", "-1", "10", "4")]
    fields = ("producto", "subcategoria", "unidades", "precio_unitario", "oferta_id")
    lines = [
        make_raw_line(factura=f"F{n}", **dict(zip(fields, line, strict=True)))
        for n, line in enumerate(sales)
    ]
    purchases = [
        make_raw_purchase(factura=f"F{n}", fecha_orden="2024-11-05")
        for n in range(len(sales))
    ]
    uplift_df = promotions.promotion_uplift(
        ExtractStar(make_extract(spark, purchases, lines))
    )
    output_cols = (
        "oferta_id",
        "measured_lines",
        "repriced_lines",
        "unmeasured_lines",
        "unmeasured_sales",
        "net_uplift",
    )
    assert collect_sorted_rows(uplift_df, *output_cols) == [
        (1, 10, 1, 0, 0.0, 60.0),
        (2, 1, 0, 0, 0.0, 20.0),
        (3, 0, 0, 1, 7.0, None),
        (4, 0, 0, 1, -10.0, None),
    ]


def test_category_model_tokenizes_on_punctuation_and_digits(spark):
    labelled_products = [
        ("Champú suave", "Aseo"),
        ("Mesa grande", "Hogar"),
        ("Mesa baja", "Hogar"),
        ("Silla azul x", "Hogar"),
    ]
    lines = [
        make_raw_line(producto=name, categoria=label)
        for name, label in labelled_products
    ]
    lines += [
        make_raw_line(producto=name) for name in ("Champú, suave.", "(champú400)")
    ]
    predictions_df = categories.predict_categories(
        ExtractStar(make_extract(spark, lines=lines))
    )
    assert collect_sorted_rows(predictions_df, "predicted_categoria") == [("ASEO",)] * 2


def test_shrinkage_reduces_error_and_preserves_exact_estimates(spark):
    rng = random.Random(2)
    true_values = [rng.gauss(5, 1) for _ in range(200)]
    rows = [(truth, rng.gauss(truth, 3), 9.0) for truth in true_values] + [
        (7.0, 7.0, 0.0),
        (6.0, 6.0, None),
    ]
    estimates_df = make_df(spark, rows, "truth double, value double, variance double")
    shrunk_estimates = dict(
        promotions.shrink_estimates(estimates_df, "value", "variance")
        .select("truth", "value")
        .collect()
    )
    assert (shrunk_estimates[7.0], shrunk_estimates[6.0]) == (7.0, 6.0)
    squared_error = sum((shrunk_estimates[truth] - truth) ** 2 for truth in true_values)
    assert squared_error < 0.25 * sum((value - truth) ** 2 for truth, value, _ in rows)


def test_placebo_promotions_on_real_sales_show_no_uplift(spark, folders):
    """Fake promotion IDs are randomly assigned to lines that had no promotion."""
    raw = DataFolder(spark, folders["large"]).current()
    bucket = F.pmod(F.xxhash64("detalle_id"), F.lit(300))
    lines_df = raw.lines.filter(F.isnull("oferta_id")).withColumn(
        "oferta_id", F.when(bucket < 60, bucket.cast("string"))
    )
    uplift_df = promotions.promotion_uplift(
        ExtractStar(Extract(raw.purchases, lines_df))
    )
    z_scores = np.array(
        [row.net_uplift / row.standard_error for row in uplift_df.collect()]
    )
    assert len(z_scores) == 60
    assert np.mean(np.abs(z_scores) < 2) >= 0.85


def test_recommendations_prune_candidates_and_match_exhaustive_scoring(spread_spark):
    rng = random.Random(7)
    subcategories = {
        f"P{group}-{n}": f"S{group}" if group else None
        for group in range(20)
        for n in range(1, 6 + 2 * group)
    }
    weights = [1 / int(product.split("-")[1]) for product in subcategories]
    purchase_history = {
        n: set(rng.choices(list(subcategories), weights, k=5000 if n == 2 else 15))
        for n in range(2, 400)
    }
    pairs = [
        (customer, product)
        for customer, products in purchase_history.items()
        for product in products
    ]
    buyer_counts = Counter(name for _, name in pairs)
    subcategory_totals = Counter(subcategories[name] for _, name in pairs)
    expected = []
    for customer, products in purchase_history.items():
        subcategory_counts = Counter(map(subcategories.get, products))
        affinity = {
            name: subcategory_counts[name] / (total / len(pairs))
            for name, total in subcategory_totals.items()
        }
        candidates = buyer_counts.keys() - products
        scored = sorted(
            (
                -buyer_counts[name]
                * (affinity[subcategories[name]] + recommendations.PRIOR_PURCHASES),
                name,
            )
            for name in candidates
        )
        expected += [
            (customer, rank, name) for rank, (_, name) in enumerate(scored[:10], 1)
        ]

    purchases = [
        make_raw_purchase(
            factura=f"B-{n}", cliente_code=f"{n}-1", fecha_orden="2024-05-01"
        )
        for n in purchase_history
    ]
    lines = [
        make_raw_line(factura=f"B-{n}", producto=name, subcategoria=subcategories[name])
        for n, name in pairs
    ]
    star = ExtractStar(make_extract(spread_spark, purchases, lines))
    assert (
        collect_sorted_rows(recommendations.recommend_products(star, date(2025, 1, 1)))
        == expected
    )
    history_df = make_df(spread_spark, pairs, "cliente_id bigint, producto string")
    assert recommendations.score_candidates(
        history_df, star.products, 10
    ).count() < 50 * len(purchase_history)
