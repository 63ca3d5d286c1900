"""Record linkage for customers who registered more than once."""

from collections import Counter
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.retail import customer_document, pad_document
from mostrador.functions.text import fold_text, has_text
from mostrador.matching.products import one_edit_links
from mostrador.operators.columns import drop_null_keys
from mostrador.operators.components import links_within_groups, with_components
from mostrador.operators.joins import anti_join, adaptive_skew_join
from mostrador.sources.scratch import materialize

# Names are compared by exact match first, falling back to the canonical spelling of their variants.
_NAME_FIELDS = ("family", "given")
_COMPARISON_FIELDS = (
    *_NAME_FIELDS,
    *(f"{name}_variant" for name in _NAME_FIELDS),
    "region",
)


def _get_identity_documents(typed_purchases: DataFrame) -> DataFrame:
    """Return distinct pairs of customer id (``node``) and identity document, with placeholders set to null."""
    document = pad_document(customer_document("cliente_code"))
    is_valid = F.col("cliente_code").contains("-") & ~document.rlike(r"\A0+\z")
    return (
        drop_null_keys(typed_purchases, ["cliente_id"])
        .select(
            F.col("cliente_id").alias("node"),
            F.when(is_valid, document).alias("document"),
        )
        .distinct()
    )


def _document_links(documents: DataFrame) -> DataFrame:
    return links_within_groups(drop_null_keys(documents, ["document"]), ["document"])


def _with_clusters(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Add the lowest id (``master_id``) and size (``cluster_size``) of each customer's connected component."""
    members = with_components(customers, "cliente_id", links)
    clusters = members.groupBy("component").agg(
        F.min("cliente_id").alias("master_id"), F.count("*").alias("cluster_size")
    )
    return adaptive_skew_join(members, clusters, ["component"]).drop("component")


def identity_clusters(typed_purchases: DataFrame) -> DataFrame:
    """Cluster the customer ids that share an identity document, directly or transitively."""
    documents = materialize(_get_identity_documents(typed_purchases))
    customers = documents.select(F.col("node").alias("cliente_id")).distinct()
    return _with_clusters(customers, _document_links(documents))


def _build_profiles(typed_purchases: DataFrame) -> DataFrame:
    """Return the latest non-blank names and most frequent region per customer id (``node``), all normalized."""

    def latest_non_blank(col_name: str) -> Column:
        return F.max(F.when(has_text(col_name), F.struct("fecha_orden", col_name)))[
            col_name
        ]

    region = F.when(has_text("departamento"), F.lower("departamento"))
    return (
        drop_null_keys(typed_purchases, ["cliente_id"])
        .groupBy(F.col("cliente_id").alias("node"))
        .agg(
            fold_text(latest_non_blank("apellidos")).alias("family"),
            fold_text(latest_non_blank("nombres")).alias("given"),
            F.mode(region, deterministic=True).alias("region"),
        )
    )


def _link_truncated_names(names: DataFrame) -> DataFrame:
    """Link a given name that is a prefix of exactly one longer given name with the same family name.

    A prefix may end mid-word only if its last word never occurs as a non-final word of a given name, as
    "Maria" does in "Maria Elena". So "Rodri" matches "Rodrigo", but "Maria" then never matches "Mariano".
    """
    leading_words = F.slice(F.split("given", " "), 1, F.size(F.split("given", " ")) - 1)
    prefix = F.left("given", F.col("length"))
    prefixes = names.filter(F.length("given") > 1).withColumn(
        "length", F.explode(F.sequence(F.lit(1), F.length("given") - 1))
    )
    ends_mid_word = F.substr("given", F.col("length") + 1, F.lit(1)) != " "
    prefixes = prefixes.select(
        F.xxhash64("family", prefix).alias("node"),
        F.col("node").alias("hub"),
        F.when(ends_mid_word, F.xxhash64(F.substring_index(prefix, " ", -1))).alias(
            "word"
        ),
    )
    words = names.select(F.explode(leading_words)).select(
        F.xxhash64("col").alias("word")
    )
    candidates = adaptive_skew_join(
        prefixes, names.select("node"), ["node"], "left_semi"
    )
    match_counts = (
        anti_join(candidates, words, ["word"])
        .groupBy("node")
        .agg(F.min("hub"), F.count("*").alias("count"))
    )
    return match_counts.filter("count = 1").drop("count")


def _with_name_variants(profiles: DataFrame) -> DataFrame:
    """Add a canonical spelling for full names linked by a typo in either name or by a truncated given name."""
    full_names = drop_null_keys(profiles, _NAME_FIELDS).select(
        F.xxhash64(*_NAME_FIELDS).alias("node"), *_NAME_FIELDS
    )
    distinct_names = materialize(full_names.distinct())
    typo_links = [
        one_edit_links(
            distinct_names.select(
                "node", F.col(field).alias("text"), F.col(blocking_key).alias("scope")
            )
        )
        for field, blocking_key in (_NAME_FIELDS, _NAME_FIELDS[::-1])
    ]
    links = reduce(DataFrame.union, typo_links, _link_truncated_names(distinct_names))
    spellings = distinct_names.toDF(
        "component", *(f"{name}_variant" for name in _NAME_FIELDS)
    )
    clustered_profiles = with_components(
        profiles.withColumn("form", F.xxhash64(*_NAME_FIELDS)), "form", links
    )
    return adaptive_skew_join(
        clustered_profiles, spellings, ["component"], "left"
    ).drop("form", "component")


def _agreement_counts(
    profiles: DataFrame, known_links: DataFrame
) -> Counter[tuple[str, ...]]:
    """Count known duplicate pairs by agreement pattern (the exact set of matching fields); 17 are possible."""
    pairs = known_links
    for side in ("node", "hub"):
        values = profiles.select(
            F.col("node").alias(side),
            F.struct(*_COMPARISON_FIELDS).alias(f"{side}_values"),
        )
        pairs = adaptive_skew_join(pairs, values, [side])
    agreement_flags = [
        F.coalesce(
            F.col(f"node_values.{name}") == F.col(f"hub_values.{name}"), F.lit(False)
        ).alias(name)
        for name in _COMPARISON_FIELDS
    ]
    counts = Counter()
    for row in pairs.groupBy(*agreement_flags).count().collect():
        implied_fields = [f"{name}_variant" for name in _NAME_FIELDS if row[name]]
        if fields := tuple(
            name
            for name in _COMPARISON_FIELDS
            if row[name] and name not in implied_fields
        ):
            counts[fields] += row["count"]
    return counts


def name_evidence(profiles: DataFrame, known_links: DataFrame) -> DataFrame:
    """Estimate, per id and agreement pattern, the probability that an id with the same ``values`` is a match.

    Uses the Fellegi-Sunter model with frequency weights. The odds are the ratio of known duplicates
    with this pattern to the non-matching pairs expected to agree by chance, given the values'
    frequencies. They depend only on the shared values, so scoring needs no candidate pairs. Known
    duplicates exclude those with no shared document, which makes the estimate conservative.
    """
    total = profiles.count()
    agreements = _agreement_counts(profiles, known_links)
    weighted = profiles
    for name in sorted({name for fields in agreements for name in fields}):
        frequencies = profiles.groupBy(name).agg(
            (F.count("*") / total).alias(f"{name}_share")
        )
        weighted = adaptive_skew_join(weighted, frequencies, [name], "left")

    def score_pattern(fields: tuple[str, ...], match_count: int) -> Column:
        expected_non_matches = reduce(
            mul, (F.col(f"{name}_share") for name in fields), F.lit(total * total / 2)
        )
        return F.struct(
            F.array(F.lit(",".join(fields)), *fields).alias("values"),
            (match_count / (expected_non_matches + match_count)).alias("probability"),
        )

    scores = F.array(*(score_pattern(*agreement) for agreement in agreements.items()))
    return weighted.select(
        "node",
        F.inline(scores.cast("array<struct<values:array<string>,probability:double>>")),
    )


def link_records(typed_purchases: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster customer ids by shared documents and by a name and region model trained on the document matches.

    ``name_probability`` is the highest name-based match probability with another id, or null if none
    reaches ``threshold``. ``shares_document`` indicates whether a shared document confirms a duplicate.
    """
    profiles = materialize(
        _with_name_variants(materialize(_build_profiles(typed_purchases)))
    )
    document_links = materialize(
        _document_links(_get_identity_documents(typed_purchases)).distinct()
    )
    candidates = materialize(
        name_evidence(profiles, document_links).filter(
            F.col("probability") >= threshold
        )
    )
    name_links = links_within_groups(candidates, ["values"])

    shared_values = candidates.groupBy("values").count().filter(F.col("count") > 1)
    match_evidence = (
        adaptive_skew_join(candidates, shared_values, ["values"], "left_semi")
        .select("node", "probability", F.lit(False).alias("document"))
        .union(
            document_links.select(
                F.explode(F.array("node", "hub")), F.lit(None), F.lit(True)
            )
        )
        .union(profiles.select("node", F.lit(None), F.lit(False)))
        .groupBy(F.col("node").alias("cliente_id"))
        .agg(
            F.bool_or("document").alias("shares_document"),
            F.max("probability").alias("name_probability"),
        )
    )
    return _with_clusters(match_evidence, document_links.union(name_links)).select(
        "cliente_id", "master_id", "cluster_size", "shares_document", "name_probability"
    )
