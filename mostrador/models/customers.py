"""Repeat purchase prediction and customer segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import date_literal, shift_month
from mostrador.models.logistic import fit_logistic_scorer
from mostrador.operators.columns import drop_null_keys
from mostrador.reports.customers import compute_rfm_metrics
from mostrador.sources.scratch import Scratch, materialize
from mostrador.star import StarSchema

_BEHAVIOR_FEATURES = ("log_order_days", "log_recency", "log_tenure", "overdue")


def _build_features_at_cutoff(
    order_days: DataFrame, cutoff: date, months: int
) -> DataFrame:
    """Build customer features from orders before ``cutoff``, and the label from the ``months`` after."""
    age_days = F.datediff(date_literal(cutoff), "fecha_orden")
    is_before_cutoff = age_days > 0
    in_label_window = ~is_before_cutoff & (
        F.col("fecha_orden") < date_literal(shift_month(cutoff, months))
    )
    recency = F.min(F.when(is_before_cutoff, age_days))
    tenure = F.max(age_days)
    order_day_count = F.count_if(is_before_cutoff)
    return (
        order_days.groupBy("cliente_id")
        .agg(
            F.max(F.when(is_before_cutoff, F.col("fecha_orden"))).alias("last_order"),
            order_day_count.alias("order_days"),
            F.bool_or(in_label_window).alias("came_back"),
            F.log(order_day_count).alias("log_order_days"),
            F.log1p(recency / 30).alias("log_recency"),
            F.log1p(tenure / 30).alias("log_tenure"),
            # Expected number of orders since the last one, at the customer's historical order rate.
            F.log1p(
                F.try_divide(recency * (order_day_count - 1), tenure - recency + 90)
            ).alias("overdue"),
        )
        .filter(F.col("order_days") > 0)
    )


def predict_returns(star: StarSchema, cutoff: date, months: int = 6) -> DataFrame:
    """Predict each existing customer's probability of buying within ``months`` of the ``cutoff`` month.

    The model is trained at a cutoff ``months`` earlier, so its labels only use data from before
    ``cutoff``. ``came_back`` holds the actual outcome for evaluation.
    """
    order_days = materialize(
        drop_null_keys(star.purchases, ["cliente_id", "fecha_orden"])
        .select("cliente_id", "fecha_orden")
        .distinct()
    )
    training_df = _build_features_at_cutoff(
        order_days, shift_month(cutoff, -months), months
    )
    encoder = VectorAssembler(inputCols=list(_BEHAVIOR_FEATURES), outputCol="features")
    score = fit_logistic_scorer(training_df, "came_back", encoder, "return_probability")
    return score(_build_features_at_cutoff(order_days, cutoff, months)).drop(
        *_BEHAVIOR_FEATURES
    )


def _log_standardize(customers: DataFrame, metric_columns: list[str]) -> list[Column]:
    """Standardize ``ln(1 + x)`` of each metric to mean 0 and variance 1; constant metrics become 0."""
    log_columns = [
        F.log1p(F.greatest(F.col(name), F.lit(0))) for name in metric_columns
    ]
    stats = customers.agg(
        *(
            F.struct(F.avg(column), F.stddev_pop(column), F.min(column) < F.max(column))
            for column in log_columns
        )
    ).first()
    return [
        (column - mean) / stddev if has_variance else F.lit(0.0)
        for column, (mean, stddev, has_variance) in zip(log_columns, stats, strict=True)
    ]


def segment_customers(
    star: StarSchema, as_of: date, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster customers on their RFM metrics with k-means; segment 0 has the lowest spend."""
    customers = materialize(compute_rfm_metrics(star, as_of))
    metric_columns = ["recency_days", "frequency", "monetary"]
    features = _log_standardize(customers, metric_columns)

    with Scratch(customers.sparkSession) as scratch:
        grouped = customers.groupBy(
            *(
                feature.alias(name)
                for feature, name in zip(features, metric_columns, strict=True)
            )
        )
        weighted_points = scratch.keep(grouped.count())
        if weighted_points.isEmpty():
            return customers.withColumn("segment", F.lit(0))
        vectors = VectorAssembler(
            inputCols=metric_columns, outputCol="features"
        ).transform(weighted_points)
        model = KMeans(
            k=segments, weightCol="count", seed=seed, maxIter=40, tol=0.01
        ).fit(vectors)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - value) ** 2
            for feature, value in zip(features, centroid, strict=True)
        )

    segment_distances = [
        F.struct(
            squared_distance(centroid).alias("distance"),
            F.lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return customers.withColumn(
        "segment", F.array_min(F.array(*segment_distances))["segment"]
    )
