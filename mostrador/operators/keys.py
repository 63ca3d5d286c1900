"""Surrogate keys for tables without an identity column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.operators.ordering import hash_block, running_totals


def assign_surrogate_keys(
    new_rows: DataFrame,
    natural_key: str,
    id_column: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Assign consecutive ids to ``new_rows``, starting at 1 or after the maximum id in ``existing``.

    Rows are ordered by the hash of their natural key. This distributes them evenly and makes
    the ids independent of partitioning, so task retries produce the same ids. The natural key
    must be unique in ``new_rows``, which is read twice.
    """
    key_hash = F.xxhash64(natural_key)
    numbered = running_totals(
        new_rows,
        [],
        [key_hash, natural_key],
        {id_column: F.lit(1)},
        block=hash_block(key_hash),
    ).drop(f"{id_column}_total")
    if existing is None:
        return numbered
    max_id = existing.select(F.greatest(F.max(id_column), F.lit(0))).scalar()
    return numbered.withColumn(id_column, F.col(id_column) + max_id)
