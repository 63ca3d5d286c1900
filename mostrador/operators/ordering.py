"""Running totals, ranks and lag for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName
from mostrador.operators.joins import null_safe_join
from mostrador.sources.scratch import materialize

_HASH_BLOCK_BITS = 14


def hash_block(hash_value: Column) -> Column:
    """Map a 64-bit hash to one of 16,384 equal-width blocks, preserving sort order."""
    return F.shiftright(hash_value, 64 - _HASH_BLOCK_BITS)


def _assign_range_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Assign rows to evenly sized range blocks. Boundaries are sampled, so the result is materialized."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
    block: Column | None = None,
) -> DataFrame:
    """Add an inclusive running total ``<name>`` and a group total ``<name>_total`` for each measure.

    A regular window processes each group in a single task. This splits the sort order into blocks,
    sums each block independently and offsets it by the totals of the preceding blocks, so the
    group-wide window processes only one row per block.

    ``order_by`` must be unique within a group. Blocks come from range partitioning unless the caller
    supplies a ``block`` expression that is evenly distributed and non-decreasing in sort order.
    """
    df = (
        _assign_range_blocks(df, [*group_by, *order_by])
        if block is None
        else df.withColumn("_block", block)
    )
    df = df.withColumn("_segment", F.struct(*group_by, "_block"))

    block_sums = df.groupBy("_segment").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*(f"_segment.{name}" for name in group_by))
    preceding_window = group_window.orderBy("_segment._block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = block_sums.select(
        "_segment",
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    running_window = (
        Window.partitionBy("_segment")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.coalesce(f"_before_{name}", F.lit(0))
        + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    temp_columns = ["_segment", "_block", *(f"_before_{name}" for name in measures)]
    return df.join(offsets, "_segment").withColumns(totals).drop(*temp_columns)


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct holding the preceding row in the group, or null for the first row.

    This is a ``lag`` that scales to groups of any size: rows are split into blocks in ascending
    order, and the first row of each block uses the last row of the preceding block. ``order_by``
    must be unique within a group.
    """
    row = F.struct(
        *group_by,
        *order_by,
        *(c for c in df.columns if c not in (*group_by, *order_by)),
    )
    blocks = _assign_range_blocks(df, [*group_by, *order_by])
    boundary_rows = (
        blocks.groupBy("_block")
        .agg(F.max(row).alias("_last"))
        .select(
            "_block", F.lag("_last").over(Window.orderBy("_block")).alias("_handed_on")
        )
    )
    is_same_group = F.struct(*group_by) == F.struct(
        *(f"_handed_on.{name}" for name in group_by)
    )
    lag_in_block = F.lag(row).over(
        Window.partitionBy("_block", *group_by).orderBy(*order_by)
    )
    # Safe to broadcast: there is one boundary row per shuffle partition, regardless of data size.
    return (
        blocks.join(F.broadcast(boundary_rows), "_block")
        .withColumn(
            "previous",
            F.coalesce(lag_in_block, F.when(is_same_group, F.col("_handed_on"))),
        )
        .drop("_block", "_handed_on")
    )


def value_positions(
    df: DataFrame, group_by: Sequence[str], value_column: str, descending: bool = False
) -> DataFrame:
    """Return one row per group and distinct value, with the value's position in the sorted group.

    ``rows_before`` counts the rows that sort strictly before the value, ``rows_through`` also
    includes rows equal to it, and ``group_rows`` is the group size. Ties are aggregated first,
    so they add no sorting cost.
    """
    counts = df.groupBy(*group_by, value_column).count()
    sort_order = F.desc(value_column) if descending else F.asc(value_column)
    return running_totals(
        counts, group_by, [sort_order], {"rows": F.col("count")}
    ).select(
        *group_by,
        value_column,
        (F.col("rows") - F.col("count")).alias("rows_before"),
        F.col("rows").alias("rows_through"),
        F.col("rows_total").alias("group_rows"),
    )


def rank_descending(
    df: DataFrame, group_by: Sequence[str], value_column: str, rank_column: str
) -> DataFrame:
    """Add each row's descending rank within its group, with gaps after ties. ``df`` is read twice."""
    ranks = value_positions(df, group_by, value_column, descending=True).select(
        *group_by, value_column, (F.col("rows_before") + 1).alias(rank_column)
    )
    return null_safe_join(df, ranks, [*group_by, value_column])
