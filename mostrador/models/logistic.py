"""Logistic regression shared by the binary classification models."""

import json
from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.sources.scratch import Scratch


def _probability_column(model: LogisticRegressionModel) -> Column:
    """Return the predicted probability as a column expression over ``features``.

    ``model.transform`` would send the training summary to the executors, and with it the session,
    which Spark 4.1 cannot serialize once any query in it has observed metrics.
    """
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = F.unwrap_udt("features")
    terms = F.transform(
        vector["values"],
        lambda value, index: value
        * weights[F.coalesce(vector["indices"][index], index)],
    )
    margin = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + F.exp(-margin))


def fit_logistic_scorer(
    training_df: DataFrame, label_column: str, encoder: Transformer, output_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Fit a logistic regression and return a function that adds its probability as ``output_column``.

    ``encoder`` builds ``features`` from its input columns. Duplicate training rows are aggregated
    first, so the optimizer iterates over distinct rows weighted by count. If either class is
    missing from the training data, every row gets the Laplace-smoothed positive rate.
    """
    with Scratch(training_df.sparkSession) as scratch:
        label = F.col(label_column).cast("double").alias("label")
        weighted_df = scratch.keep(
            training_df.groupBy(*encoder.getInputCols(), label).count()
        )
        class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            probability = F.lit(
                (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
            )
        else:
            estimator = LogisticRegression(
                weightCol="count", regParam=0.005, maxIter=30, tol=1e-4
            )
            probability = _probability_column(
                estimator.fit(encoder.transform(weighted_df))
            )
    return lambda df: encoder.transform(df).select(
        *df.columns, probability.alias(output_column)
    )
