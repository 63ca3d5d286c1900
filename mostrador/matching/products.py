"""Fuzzy matching of misspelled names that split one product across several dimension rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.functions.text import fold_text
from mostrador.operators.components import links_within_groups, with_components
from mostrador.operators.joins import adaptive_skew_join
from mostrador.sources.scratch import materialize

_MAX_SEGMENT_LENGTH = 32


def _digest(*cols: Column | str) -> Column:
    return F.unhex(F.sha2(F.to_json(F.array(*cols)), 256))


def _split_segments(texts: DataFrame) -> DataFrame:
    """Split each text into short ``segment`` rows, each with a ``context`` hash of the surrounding text.

    Two texts at edit distance 1 share the context of the segment containing the edit. Segment
    boundaries depend on the longer text's length, so each text is split twice: once as the longer
    of a pair and once as the shorter, whose segments have one character fewer.
    """
    length = F.length("text")
    longer_len = F.col("longer")
    width = F.least(F.ceil(longer_len / 2), F.lit(_MAX_SEGMENT_LENGTH)).cast("int")
    start = F.col("start")
    suffix_len = F.greatest(longer_len - start - width, F.lit(0))
    return (
        texts.withColumn(
            "longer", F.explode(F.sequence(F.greatest(length, F.lit(1)), length + 1))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(0), longer_len - 1, width)))
        .select(
            "node",
            _digest(
                "scope",
                longer_len.cast("string"),
                F.left("text", start),
                F.right("text", suffix_len),
            ).alias("context"),
            F.substr("text", start + 1, length - start - suffix_len).alias("segment"),
            (length < longer_len).alias("is_short"),
        )
    )


def one_edit_links(texts: DataFrame) -> DataFrame:
    """Link the ``node`` ids of distinct ``text`` values at edit distance 1 within the same ``scope``.

    For contexts shared by multiple texts, each segment is expanded into one wildcard pattern per
    position: the wildcard replaces a character in a full segment and is inserted into a short one.
    Texts with the same pattern are all within one edit of each other, so no pairwise comparison is
    needed. Shuffle size grows linearly with text length.
    """
    segments = _split_segments(texts)
    shared_contexts = segments.groupBy("context").count().filter(F.col("count") > 1)
    num_dropped = (~F.col("is_short")).cast("int")
    edit_pos = F.col("hole")
    patterns = (
        adaptive_skew_join(segments, shared_contexts, ["context"], "left_semi")
        .withColumn(
            "hole", F.explode(F.sequence(F.lit(0), F.length("segment") - num_dropped))
        )
        .withColumn(
            "rest",
            F.concat(
                F.left("segment", edit_pos),
                F.substr("segment", edit_pos + num_dropped + 1),
            ),
        )
    )
    match_keys = ["context", "hole", "rest"]
    return links_within_groups(
        materialize(patterns.select("node", *match_keys)), match_keys
    )


def name_clusters(lines: DataFrame) -> DataFrame:
    """Cluster product names linked transitively by single-character edits, ignoring accents, case and spacing.

    Names with different digits are never merged, since digits distinguish models and sizes.
    """
    names = materialize(
        lines.groupBy("producto")
        .agg(F.count("*").alias("line_count"))
        .withColumn("text", fold_text("producto"))
        .withColumn("node", _digest("text"))
    )
    normalized_names = names.select(
        "node", "text", F.regexp_replace("text", "[^0-9]+", "").alias("scope")
    ).distinct()
    members = with_components(
        names.drop("text"), "node", one_edit_links(normalized_names)
    )
    frequency_sort_key = F.struct((-F.col("line_count")).alias("fewer"), "producto")
    clusters = members.groupBy("component").agg(
        F.min(frequency_sort_key)["producto"].alias("usual_name"),
        F.count("*").alias("cluster_size"),
    )
    return adaptive_skew_join(members, clusters, ["component"]).select(
        "producto", "line_count", "usual_name", "cluster_size"
    )
