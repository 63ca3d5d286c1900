"""Entity resolution jobs that run on the current extract of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from mostrador.matching import customers, products
from mostrador.star import get_current_star_schema


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer ids that share identity documents, directly or transitively.

    A customer who registers again gets a new id, which splits their history. Returns every id with
    the lowest id in its cluster. Placeholder documents are excluded from matching.
    """
    return customers.identity_clusters(
        get_current_star_schema(spark, data_dir).typed_purchases
    )


def customer_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link duplicate customer ids by identity document, and by name and region where no document is shared.

    Agreement patterns are learned from ids that share a document, and rare names are weighted more
    heavily than common ones. Returns every id with its cluster and match evidence.
    """
    return customers.link_records(
        get_current_star_schema(spark, data_dir).typed_purchases
    )


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each product name and pick a canonical spelling.

    The name is the product's only key, so a typo creates a new product and splits its sales. Returns
    every name with the most frequent spelling in its cluster, ready to use as a correction table.
    """
    return products.name_clusters(get_current_star_schema(spark, data_dir).lines)
