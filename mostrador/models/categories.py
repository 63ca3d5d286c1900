"""Product category classification from product names."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import has_text
from mostrador.sources.scratch import materialize
from mostrador.star import StarSchema

# A labelled product is held out if the length of its name is a multiple of this.
HOLDOUT_MODULUS = 5


def _extract_terms(column: str) -> Column:
    """Tokenize a product name into words, four-letter prefixes and a first-word token.

    A word is any run of letters, regardless of adjacent characters. Prefixes make the features
    robust to typos and inflections.
    """
    words = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}]+"), 0)
    prefixes = F.transform(
        words, lambda word: F.concat(F.substring(word, 1, 4), F.lit("-"))
    )
    first_word = F.transform(
        F.slice(words, 1, 1), lambda word: F.concat(F.lit("^"), word)
    )
    return F.concat(words, prefixes, first_word)


def predict_categories(star: StarSchema) -> DataFrame:
    """Predict categories for unlabelled and held-out products with a naive Bayes classifier."""
    product_role = (
        F.when(~has_text("categoria"), "unlabelled")
        .when(F.length("producto") % HOLDOUT_MODULUS == 0, "held_out")
        .otherwise("training")
    )
    products = materialize(
        star.products.select(
            "producto", product_role.alias("product_role"), "categoria"
        )
    )
    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=1 << 15, binary=True
    )
    encoded_df = encoder.transform(
        products.withColumn("terms", _extract_terms("producto"))
    )
    is_training = F.col("product_role") == "training"
    training_df = encoded_df.filter(is_training)
    scoring_df = encoded_df.filter(~is_training)

    indexer = StringIndexer(inputCol="categoria", outputCol="label").fit(training_df)
    if len(indexer.labels) < 2:
        prediction = F.lit(indexer.labels[0] if indexer.labels else None).cast("string")
    else:
        scoring_df = (
            NaiveBayes(smoothing=0.1)
            .fit(indexer.transform(training_df))
            .transform(scoring_df)
        )
        prediction = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return scoring_df.select(*products.columns, prediction.alias("predicted_categoria"))
