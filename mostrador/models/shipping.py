"""Slow shipping prediction for orders."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions.months import date_literal
from mostrador.functions.retail import MEDIUM_DAYS
from mostrador.models.logistic import fit_logistic_scorer
from mostrador.star import StarSchema


def predict_slow_shipping(star: StarSchema, cutoff: date) -> DataFrame:
    """Train on orders shipped before ``cutoff`` and score those placed on or after it.

    Features are limited to what is known at order time: region, payment method, channel,
    month and weekday. They are hashed, so null and unseen values do not contribute to the score.
    """
    order_features = {
        "region": F.lower(F.btrim("departamento", F.lit(" \t"))),
        "payment": F.lower(F.btrim("metodo_pago", F.lit(" \t"))),
        "channel": F.col("tipo_compra"),
        "month": F.month("fecha_orden").cast("string"),
        "weekday": F.weekday("fecha_orden").cast("string"),
    }
    orders = star.purchases.withColumns(
        order_features | {"is_slow": F.col("dias_envio") > MEDIUM_DAYS}
    )
    cutoff_date = date_literal(cutoff)
    training_df = orders.filter(
        F.isnotnull("is_slow")
        & (F.col("fecha_orden") < cutoff_date)
        & (F.col("fecha_envio") < cutoff_date)
    )
    encoder = FeatureHasher(
        inputCols=list(order_features), outputCol="features", numFeatures=1 << 14
    )
    score = fit_logistic_scorer(training_df, "is_slow", encoder, "slow_probability")
    return score(orders.filter(F.col("fecha_orden") >= cutoff_date)).select(
        "venta_id", "factura", "fecha_orden", "is_slow", "slow_probability"
    )
