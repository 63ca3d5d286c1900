"""Template-based boilerplate line removal, using only DataFrame operations.

Lines are grouped by the fixed-depth tree of the Drain log parser (He, Zhu, Zheng and Lyu, 2017): first
by token count, then by leading tokens. Drain merges the lines of a leaf sequentially, which is
order-dependent and needs the whole leaf in one task. This module instead counts each token's support
at its position within the leaf. A line keeps its highest-support tokens and the rest become wildcards,
so "Last edited by Ana on Monday" matches "Last edited by Luis on Monday". This allows few wildcards in
short lines, so high-cardinality positions among otherwise equal lines also count as variable fields.
Lines with rare templates are then compared against the recurring templates of their leaf.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.documents import document_key, document_text
from mostrador.operators.bloom import BloomFilter
from mostrador.operators.joins import salted_join, adaptive_skew_join
from mostrador.sources.scratch import Scratch, materialize

WILDCARD = "<*>"

# Identifies tokens that are always treated as variable: numbers, dates, ids, email addresses and URLs.
_VARIABLE_PATTERN = r"[0-9@]|://"


def _mask_variables(line: Column) -> Column:
    """Normalize whitespace and replace known variable tokens with wildcards.

    A line consisting only of such tokens, such as a row of numbers, is left unmasked.
    """
    normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
    masked = F.regexp_replace(
        normalized, rf"(?<!\S)\S*?(?:{_VARIABLE_PATTERN})\S*", WILDCARD
    )
    has_constant = F.trim(F.replace(masked, F.lit(WILDCARD), F.lit(""))) != ""
    is_plain = ~line.rlike(r"[0-9@:\t-\r]") & ~line.contains("  ")
    return (
        F.when(is_plain, F.trim(line)).when(has_constant, masked).otherwise(normalized)
    )


def _parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return one row per non-blank line, with its ``masked`` text and parse tree ``leaf``."""
    lines = docs.select(document_key(), document_text()).select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    masked = (
        lines.filter(F.col("line").rlike(r"\S"))
        .withColumn("masked", _mask_variables(F.col("line")))
        .drop("line")
    )
    num_spaces = F.octet_length("masked") - F.octet_length(
        F.replace("masked", F.lit(" "), F.lit(""))
    )
    return masked.withColumn(
        "leaf", F.xxhash64(num_spaces, F.substring_index("masked", " ", depth))
    )


def _explode_tokens(lines: DataFrame, *columns: str) -> DataFrame:
    """Explode the non-null ``tokens`` into rows keyed by ``cell``, a hash of leaf, position and token."""
    tokens = lines.select(
        "*", F.posexplode("tokens").alias("position", "token")
    ).filter("token IS NOT NULL")
    return tokens.select(
        *columns, F.xxhash64("leaf", "position", "token").alias("cell")
    )


def _compute_token_support(shapes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``tokens`` and their ``supports`` for each ``shape`` (the hash of a masked line).

    ``shapes`` must contain all distinct masked lines of each leaf it covers.
    """
    tokens = _explode_tokens(
        shapes.withColumn("tokens", F.split("masked", " ")),
        "leaf",
        "shape",
        "position",
        "token",
    )
    cell_counts = scratch.keep(tokens.groupBy("cell").count().filter("count > 1"))
    token_support = F.struct(
        "position", "token", F.coalesce("count", F.lit(1)).alias("support")
    )
    return (
        salted_join(tokens, cell_counts, ["cell"], "left", sizes=cell_counts)
        .groupBy("leaf", "shape")
        .agg(F.sort_array(F.collect_list(token_support)).alias("line"))
        .select(
            "leaf",
            "shape",
            F.col("line.token").alias("tokens"),
            F.col("line.support").alias("supports"),
        )
    )


def _constant_tokens(min_support: Column) -> Column:
    """Return ``tokens`` with those below ``min_support`` replaced by null."""
    is_constant = F.zip_with(
        "supports",
        F.array_repeat(min_support, F.size("tokens")),
        lambda n, cutoff: n >= cutoff,
    )
    return F.zip_with(
        "tokens", is_constant, lambda token, constant: F.when(constant, token)
    )


def _support_at_rank(rank: Column) -> Column:
    return F.element_at(F.sort_array("supports", asc=False), rank.cast("int"))


def _assign_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Add each line's ``template`` hash and ``needed``, the number of positions required to match it."""
    min_matches = F.ceil(F.round(F.size("tokens") * similarity, 6)).cast("int")
    template = F.array_join(
        _constant_tokens(_support_at_rank(min_matches)), " ", WILDCARD
    )
    return lines.withColumns({"needed": min_matches, "template": F.xxhash64(template)})


def _build_fallback_templates(
    lines: DataFrame, min_values: int, scratch: Scratch
) -> DataFrame:
    """Build a fallback ``template`` for lines with more variable fields than their primary template allows.

    A token is variable if half of the tokens in its line have at least ``min_values`` times its support.
    The remaining tokens form a fallback template if at least ``min_values`` distinct lines share it.
    Its ``tokens`` are null at the variable positions, and all other positions are ``needed`` for a match.
    """
    constants = _constant_tokens(
        F.floor(_support_at_rank(F.ceil(F.size("tokens") / 2)) / min_values) + 1
    )
    candidates = scratch.keep(
        lines.filter(F.array_max("supports") >= min_values)
        .withColumn("tokens", constants)
        .withColumn("constants", F.size(F.array_compact("tokens")))
        .filter("constants < needed")
        .select("leaf", "shape", "tokens", F.col("constants").alias("needed"))
        .withColumn("template", F.xxhash64(F.array_join("tokens", " ", "")))
    )
    frequent_templates = scratch.keep(
        candidates.groupBy("template").count().filter(F.col("count") >= min_values)
    )
    return scratch.keep(
        salted_join(
            candidates,
            frequent_templates,
            ["template"],
            "left_semi",
            sizes=frequent_templates,
        )
    )


def _find_template_variants(
    lines: DataFrame, members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the ``shape`` of each line that shares at least ``needed`` cells with one template's ``members``.

    A highly variable line produces many templates, and comparing them all with its variants would be
    quadratic. Instead, each cell first votes for the most frequent template containing it, which resolves
    most lines. The rest are compared with every possible match, found by prefix filtering on their rarest cells.
    """
    template_cells = scratch.keep(
        _explode_tokens(members, "template", "documents", "needed").distinct()
    )
    top_templates = scratch.keep(
        template_cells.groupBy("cell").agg(
            F.max(F.struct("documents", "template", "needed")).alias("lead"),
            F.count("*").alias("holders"),
            F.min("needed").alias("least"),
        )
    )
    line_cells = scratch.keep(
        BloomFilter(top_templates.select("cell")).candidates(
            _explode_tokens(lines, "shape"), "cell"
        )
    )
    votes = scratch.keep(
        salted_join(line_cells, top_templates, ["cell"])
        .repartition("shape")
        .groupBy("shape", "lead")
        .agg(
            F.collect_list(F.struct("holders", "cell")).alias("votes"),
            F.min("least").alias("least"),
        )
        .groupBy("shape")
        .agg(
            F.bool_or(F.size("votes") >= F.col("lead.needed")).alias("settled"),
            F.sort_array(F.flatten(F.collect_list("votes")))["cell"].alias("cells"),
            (F.sum(F.size("votes")) - F.min("least")).cast("int").alias("spare"),
        )
        .filter("spare >= 0")
    )
    matched = votes.filter("settled").select("shape")
    unresolved = votes.filter("NOT settled")
    if unresolved.isEmpty():
        return matched
    # A matching template lacks at most ``spare`` of the cells, so it must contain one of any ``spare + 1``.
    probes = unresolved.select(
        "shape",
        "cells",
        F.explode(F.slice("cells", 1, F.col("spare") + 1)).alias("cell"),
    )
    candidate_pairs = (
        salted_join(probes, template_cells, ["cell"])
        .select("shape", "template", "cells")
        .distinct()
    )
    pair_cells = candidate_pairs.select(
        "shape", "template", F.explode("cells").alias("cell")
    )
    overlaps = (
        adaptive_skew_join(pair_cells, template_cells, ["template", "cell"])
        .groupBy("shape", "template", "needed")
        .count()
    )
    return matched.union(overlaps.filter("count >= needed").select("shape"))


def _find_recurring_lines(
    docs: DataFrame, min_documents: int, depth: int, similarity: float, min_values: int
) -> DataFrame:
    """Return the line numbers to remove, as ``dropped_lines``, for each ``doc`` with recurring lines."""
    parsed = _parse_lines(docs, depth).withColumn("shape", F.xxhash64("masked"))
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(parsed.drop("masked"))
        leaves = scratch.keep(
            lines.groupBy("leaf")
            .agg(
                F.count("*").alias("count"),
                (F.min("shape") != F.max("shape")).alias("mixed"),
            )
            .filter(F.col("count") >= min_documents)
        )
        # Only leaves with multiple distinct lines need generalizing, so only their text is shuffled.
        mixed_leaves = leaves.filter("mixed").select("leaf")
        shapes = scratch.keep(
            BloomFilter(mixed_leaves)
            .candidates(parsed, "leaf")
            .groupBy("leaf", "shape", "masked")
            .count()
        )
        shapes = scratch.keep(
            salted_join(shapes, mixed_leaves, ["leaf"], "left_semi", sizes=leaves)
        )
        shape_sizes = shapes.select("shape", "count")
        generalized = scratch.keep(
            _assign_templates(_compute_token_support(shapes, scratch), similarity)
        )
        fallbacks = _build_fallback_templates(
            generalized, min_values, scratch
        ).withColumn("is_frame", F.lit(True))
        templates = (
            generalized.drop("supports")
            .withColumn("is_frame", F.lit(False))
            .unionByName(fallbacks)
        )

        candidate_lines = BloomFilter(leaves.select("leaf")).candidates(lines, "leaf")
        templated = scratch.keep(
            salted_join(
                candidate_lines,
                templates.select("shape", "template"),
                ["shape"],
                "left",
                sizes=shape_sizes,
            ).withColumn("template", F.coalesce("template", "shape"))
        )
        recurring = scratch.keep(
            templated.groupBy("leaf", "template")
            .agg(
                F.count_distinct("doc").alias("documents"), F.count("*").alias("count")
            )
            .filter(F.col("documents") >= min_documents)
        )
        leaf_templates = BloomFilter(recurring.select("leaf")).candidates(
            templates, "leaf"
        )
        leaf_templates = scratch.keep(
            salted_join(
                leaf_templates,
                recurring.select("template", "documents"),
                ["template"],
                "left",
                sizes=recurring,
            )
        )
        members = leaf_templates.filter("documents IS NOT NULL")
        rare = leaf_templates.filter("documents IS NULL AND NOT is_frame").join(
            members.filter("is_frame"), "shape", "left_anti"
        )
        variants = _find_template_variants(rare, members, scratch)

        def select_matching_lines(
            matches: DataFrame, key: str, sizes: DataFrame
        ) -> DataFrame:
            return salted_join(
                templated.select("doc", "line_number", key),
                matches,
                [key],
                "left_semi",
                sizes,
            ).drop(key)

        dropped = select_matching_lines(recurring, "template", recurring).union(
            select_matching_lines(variants, "shape", shape_sizes)
        )
        line_numbers = F.sort_array(F.collect_set("line_number"))
        return materialize(
            dropped.groupBy("doc").agg(line_numbers.alias("dropped_lines"))
        )


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    depth: int = 2,
    similarity: float = 0.7,
    min_values: int = 10,
) -> DataFrame:
    """Remove every line whose template occurs in at least ``min_documents`` documents.

    Lines share a template only if they have the same token count and the same first ``depth`` tokens,
    and the fraction of matching positions is at least ``similarity``. Tokens with equal support are kept
    or generalized together. A line is also removed if it meets that threshold against a recurring template,
    where a wildcard matches any value it takes in the template's lines.

    Regardless of ``similarity``, up to half of a line's positions count as variable fields if they take at
    least ``min_values`` distinct values among otherwise identical lines, as in "Posted by <name>". With
    fewer values, the lines are treated as prose that happens to share a prefix.

    Templates are compared by 64-bit hash. Deduplicate documents first, or a heavily duplicated
    document will lose all its lines.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and the zero-based ``dropped_lines``.
    Blank lines are preserved. A null or empty text has no lines and is returned unchanged. Duplicate
    rows count as one document, and each gets the same result.
    """
    if min_documents < 2 or depth < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "need min_documents of 2 or more, a depth of 1 or more and a similarity in (0, 1]"
        )
    if min_values < 2:
        raise ValueError("need min_values of 2 or more")
    dropped = _find_recurring_lines(docs, min_documents, depth, similarity, min_values)
    # Use a shuffle hash join with the line numbers as the build side to avoid sorting the texts.
    joined = docs.select(document_key(), F.col("text").cast("string")).join(
        dropped.hint("shuffle_hash"), "doc", "left"
    )
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped_lines"
    )
    cleaned_text = F.array_join(
        F.transform(remaining_indices, lambda index: F.get("lines", index)), "\n"
    )
    return joined.withColumn("lines", F.split("text", "\n")).select(
        "doc.doc_id",
        F.when(F.col("dropped_lines").isNull(), F.col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.when(F.col("text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
    )
