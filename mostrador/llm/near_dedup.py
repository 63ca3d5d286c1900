"""Near-duplicate clustering with Circulant MinHash LSH, verifying every edge on full shingle sets.

An LSH bucket can hold a third of the corpus, so its pairs are never fully enumerated:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each node is compared with the *pivot* of each of its buckets, the member with the most band
   collisions. Among near duplicates this is the original, which connects them all.
3. If a bucket still spans several components, prefix filtering generates cross-component candidate
   pairs, which are also verified. No connection within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from mostrador.llm.documents import document_bytes, document_key, row_struct
from mostrador.llm.minhash import CirculantMinHash, shingle_hashes, shingles
from mostrador.operators.bloom import BloomFilter, sparse_join
from mostrador.operators.components import connected_components
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.sources.scratch import Scratch, materialize
from mostrador.sources.workers import map_rows, get_column_type


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. With the defaults, LSH misses one in three million pairs at the threshold.
    For a lower threshold, choose ``minhash`` based on its ``miss_probability``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minhash: CirculantMinHash = CirculantMinHash()

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need at least one word per shingle and a threshold in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as numerator and denominator, so that comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def _compute_signatures(
    similarity: SimilarityConfig, documents: Iterator[tuple]
) -> Iterator[tuple]:
    for doc, data in documents:
        hashes = shingle_hashes(data, similarity.shingle_words)
        if len(hashes):
            yield doc, len(hashes), xxh3_128_digest(hashes), similarity.minhash.buckets(
                hashes
            )
        else:
            yield doc, 0, None, None


def _verify_pairs(
    similarity: SimilarityConfig, pairs: Iterator[tuple]
) -> Iterator[tuple]:
    numerator, denominator = similarity.ratio
    cached_node, left_shingles = None, set()
    for left, right, left_data, right_data in pairs:
        if left != cached_node:
            cached_node = left
            left_shingles = set(shingles(left_data, similarity.shingle_words))
        right_shingles = set(shingles(right_data, similarity.shingle_words))
        overlap = len(left_shingles & right_shingles)
        if (
            overlap * denominator
            >= (len(left_shingles) + len(right_shingles) - overlap) * numerator
        ):
            yield left, right


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter materialized (``one``, ``other``) node pairs by exact Jaccard similarity on shingles, not hashes."""
    with_other_text = salted_join(pairs, texts.toDF("other", "other_data"), ["other"])
    joined = salted_join(
        with_other_text,
        texts.toDF("one", "one_data"),
        ["one"],
        sizes=pairs.groupBy("one").count(),
    )
    return map_rows(
        joined.select("one", "other", "one_data", "other_data"),
        partial(_verify_pairs, similarity),
        "one long, other long",
    )


def _bucket_members(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of each multi-node ``bucket`` with their ``centrality``, the sum of their bucket sizes."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.keep(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    candidates = BloomFilter(shared_buckets.select("bucket")).candidates(
        node_buckets, "bucket"
    )
    members = salted_join(candidates, shared_buckets, ["bucket"], sizes=shared_buckets)
    return scratch.keep(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )


def _pivot_pairs(members: DataFrame, scratch: Scratch) -> DataFrame:
    pivot = F.max(F.struct("centrality", "node"))["node"]
    pivots = scratch.keep(
        members.groupBy("bucket").agg(pivot.alias("other"), F.count("*").alias("count"))
    )
    pairs = salted_join(
        members.select("bucket", F.col("node").alias("one")),
        pivots,
        ["bucket"],
        sizes=pivots,
    )
    return scratch.keep(pairs.filter("one != other").select("one", "other").distinct())


def _get_candidate_texts(
    documents: DataFrame, nodes: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``data`` for nodes that share a bucket. No other text is shuffled."""
    candidate_nodes = scratch.keep(
        nodes.select("node", "doc").join(members.select("node").distinct(), "node")
    )
    texts = (
        BloomFilter(candidate_nodes.select("doc"))
        .candidates(documents, "doc")
        .dropDuplicates(["doc"])
    )
    return scratch.keep(texts.join(candidate_nodes, "doc").select("node", "data"))


def _assign_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Look up the ``component`` of each node in ``column``. An isolated node is its own component."""
    joined = salted_join(df, components.toDF(column, "label"), [column], "left")
    return joined.withColumn("component", F.coalesce("label", column)).drop("label")


def _find_unresolved_nodes(
    members: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``component`` for buckets where an unchecked pair could still merge components."""
    labelled = scratch.keep(
        _assign_components(
            members.filter("count > 2").select("bucket", "node"), "node", components
        )
    )
    unresolved = scratch.keep(
        labelled.groupBy("bucket")
        .agg(
            F.count("*").alias("count"),
            (F.min("component") != F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    return (
        salted_join(labelled, unresolved, ["bucket"], "left_semi", sizes=unresolved)
        .select("node", "component")
        .distinct()
    )


def _with_shingle_hashes(width: int, nodes: Iterator[tuple]) -> Iterator[tuple]:
    for node, component, data in nodes:
        hashes = shingle_hashes(data, width)
        yield node, component, len(hashes), hashes.view(np.int64)


def _find_cross_component_pairs(
    nodes: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return cross-component pairs that pass the prefix and positional filters (Xiao et al., 2008).

    With shingles in a global order, rarest first, the overlap of two sets is bounded by the length
    of either suffix (``remains``) starting at their first common shingle. Boilerplate shared by a
    group of texts therefore generates no candidate pairs.
    """
    numerator, denominator = similarity.ratio
    shingle_sets = map_rows(
        nodes.select("node", "component", "data"),
        partial(_with_shingle_hashes, similarity.shingle_words),
        "node long, component long, size long, shingle array<long>",
    )
    occurrences = scratch.keep(shingle_sets).withColumn("shingle", F.explode("shingle"))
    shared_shingles = scratch.keep(
        occurrences.groupBy("shingle")
        .agg(
            F.count("*").alias("count"),
            (F.min("component") != F.max("component")).alias("bridges"),
        )
        .filter("bridges")
    )
    # Shingles confined to one component would sort first, so they can be skipped.
    prefixes = scratch.keep(
        salted_join(occurrences, shared_shingles, ["shingle"], sizes=shared_shingles)
        .withColumn(
            "remains",
            F.row_number().over(
                Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
            ),
        )
        .filter(
            F.col("remains").cast("long") * denominator >= F.col("size") * numerator
        )
        .select("shingle", "component", "node", "size", F.col("remains").cast("long"))
    )

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * (numerator + denominator) >= total_size * numerator

    # Join each set to the smaller sets by size first, then by component. This avoids enumerating
    # pairs that fail the positional filter or fall within one component.
    smaller = prefixes.filter(meets_threshold(F.col("remains"), 2 * F.col("size")))
    smaller = smaller.toDF(
        "shingle", *(f"small_{name}" for name in prefixes.columns[1:])
    )
    size_keys = ["shingle", "small_size"]
    pair_size = F.col("small_size") + F.col("size")
    sizes = smaller.groupBy(*size_keys).agg(
        F.min("small_component").alias("low"), F.max("small_component").alias("high")
    )
    size_matches = salted_join(prefixes, sizes, ["shingle"]).filter(
        meets_threshold(F.col("remains"), pair_size)
    )
    size_matches = size_matches.filter(
        "small_size <= size AND (low != component OR high != component)"
    )
    candidates = adaptive_skew_join(
        size_matches,
        smaller.select(*size_keys, "small_component").distinct(),
        size_keys,
    )
    pairs = adaptive_skew_join(
        candidates.filter("small_component != component"),
        smaller,
        [*size_keys, "small_component"],
    )
    return scratch.keep(
        pairs.filter(
            F.expr("small_size < size OR small_node < node")
            & meets_threshold(F.col("small_remains"), pair_size)
        )
        .select(F.col("small_node").alias("one"), F.col("node").alias("other"))
        .distinct()
    )


def _cluster_nodes(
    documents: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    members = _bucket_members(nodes, scratch)
    texts = _get_candidate_texts(documents, nodes, members, scratch)
    components = connected_components(
        _confirmed(_pivot_pairs(members, scratch), texts, similarity)
    )
    labelled = nodes.drop("buckets").join(components, "node", "left")
    labelled = scratch.keep(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )

    unresolved = _find_unresolved_nodes(members, components, scratch).join(
        texts, "node"
    )
    cross_edges = _confirmed(
        _find_cross_component_pairs(unresolved, similarity, scratch), texts, similarity
    )
    cross_edges = scratch.keep(cross_edges)
    if cross_edges.isEmpty():
        return labelled
    for side in ("one", "other"):
        cross_edges = (
            _assign_components(cross_edges, side, components)
            .drop(side)
            .withColumnRenamed("component", side)
        )
    return scratch.keep(
        _assign_components(labelled, "component", connected_components(cross_edges))
    )


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles``, canonical key (``first``) and cluster size (``class_size``)."""
    documents = docs.select(document_key(), document_bytes())
    schema = f"doc {get_column_type(documents, 'doc')}, n_shingles long, digest binary, buckets array<long>"
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.keep(
            map_rows(documents, partial(_compute_signatures, similarity), schema)
        )
        non_empty = signatures.filter("n_shingles > 0")
        canonical_doc = F.min(F.struct(F.col("doc.doc_id").isNull(), "doc"))["doc"]
        nodes = scratch.keep(
            non_empty.groupBy("digest")
            .agg(
                canonical_doc.alias("doc"),
                F.count("*").alias("count"),
                F.any_value("buckets").alias("buckets"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labelled = _cluster_nodes(documents, nodes, similarity, scratch)
        clusters = labelled.groupBy("component").agg(
            canonical_doc.alias("first"), F.sum("count").alias("class_size")
        )
        clusters_by_digest = salted_join(
            labelled.select("digest", "component"), clusters, ["component"]
        )
        clustered = salted_join(
            non_empty.drop("buckets"), clusters_by_digest, ["digest"], sizes=nodes
        )
        empty_docs = signatures.filter("n_shingles = 0").select(
            "doc", "n_shingles", "doc", F.lit(1)
        )
        return materialize(
            clustered.select("doc", "n_shingles", "first", "class_size").union(
                empty_docs
            )
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle counts as a single shingle. Null and blank texts have no shingles and match nothing.
    Repeated rows count as duplicates. Rows with a null id still connect other rows, but
    ``component_id`` is null only if every id in the cluster is null.
    """
    return _cluster_documents(docs, similarity).select(
        "doc.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`find_near_duplicates` cluster, with all its columns."""
    duplicates = _cluster_documents(docs, similarity).filter("class_size > 1")
    keep_flags = materialize(
        duplicates.select(
            "doc", (F.col("doc") == F.col("first")).alias("stays")
        ).distinct()
    )
    # Rows with a null flag are singletons, so only the canonical rows need deduplicating.
    flagged = sparse_join(docs.select(document_key(), row_struct()), keep_flags, "doc")
    canonical_rows = flagged.filter("stays").dropDuplicates(["doc"])
    return flagged.filter(F.col("stays").isNull()).union(canonical_rows).select("row.*")
