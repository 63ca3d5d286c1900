"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mostrador.operators.joins import adaptive_skew_join
from mostrador.sources.scratch import Scratch, materialize

_PASSES_PER_HASH = 4


def links_within_groups(members: DataFrame, group_keys: list[str]) -> DataFrame:
    """Build an edge from each ``node`` to its group's minimum node (``hub``), avoiding all-pairs edges."""
    hubs = (
        members.groupBy(*group_keys)
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter(F.col("hub") != F.col("last"))
    )
    return (
        adaptive_skew_join(members, hubs, group_keys)
        .filter(F.col("node") != F.col("hub"))
        .select("node", "hub")
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace each value of ``column`` with its label; a left join keeps unlabelled values unchanged."""
    joined_df = adaptive_skew_join(df, labels.toDF(column, "_label"), [column], how)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def _materialize_edges(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Materialize deduplicated, undirected edges without self-loops, counting them in the same pass."""
    observation = Observation()
    canonical_edges = edges.filter("one != other").select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return (
        scratch.keep(
            canonical_edges.distinct().observe(observation, F.count("*").alias("edges"))
        ),
        observation.get["edges"],
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``.

    In each pass, every node merges into the node with the lowest hash among itself and its
    neighbours. A new hash seed shrinks the graph by a constant fraction regardless of topology, so
    even a long chain converges in a logarithmic number of passes. Each seed is reused for a few
    passes, which lets a star graph of any size collapse in two. Fully contracted components are
    excluded from later passes.
    """
    with Scratch(edge_list.sparkSession) as scratch:
        edges, edge_count = _materialize_edges(edge_list.toDF("one", "other"), scratch)
        labels_by_pass = []
        for pass_index in count():
            if edge_count == 0:
                break
            seed = pass_index // _PASSES_PER_HASH
            endpoints = F.array("one", "other")
            hashed_endpoints = F.array(
                *(
                    F.struct(
                        F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("end")
                    )
                    for endpoint in ("one", "other")
                )
            )
            labels = scratch.keep(
                edges.select(
                    F.explode(endpoints).alias("node"),
                    F.array_min(hashed_endpoints).alias("lowest"),
                )
                .groupBy("node")
                .agg(F.min("lowest")["end"].alias("component"))
            )
            labels_by_pass.append(labels)
            contracted_edges = _relabel(_relabel(edges, "one", labels), "other", labels)
            edges, edge_count = _materialize_edges(contracted_edges, scratch)

        # Compose the label mappings in reverse so that the large early tables are joined only once.
        components = (
            labels_by_pass.pop() if labels_by_pass else edges.toDF("node", "component")
        )
        for labels in reversed(labels_by_pass):
            components = _relabel(labels, "component", components, "left")
        return materialize(components)


def with_components(nodes: DataFrame, column: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``; each isolated node forms its own component."""
    labelled_nodes = nodes.withColumn("component", F.col(column))
    return _relabel(labelled_nodes, "component", connected_components(edges), "left")
