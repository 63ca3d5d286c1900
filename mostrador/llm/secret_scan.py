"""Detect credentials in text with pattern matching and randomness tests, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.llm.documents import document_key, document_text
from mostrador.llm.randomness import (
    ENCODINGS,
    min_token_length,
    filter_random_tokens,
    with_p_values,
)
from mostrador.sources.scratch import Scratch, materialize

RANDOM_KIND = "random"
SECRET_KINDS = ("assign", "access", "hex", RANDOM_KIND)


@dataclass(frozen=True)
class _Rule:
    """Detection rule: a ``pattern`` match is a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT_RULE = _Rule(
    "assign",
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    6,
)
_KNOWN_FORMAT_RULES = (
    _ASSIGNMENT_RULE,
    _Rule("access", r"AKIA[A-Z0-9]{16,}"),
    _Rule("hex", r"[0-9a-f]{24,}"),
)
_ACCESS_KEY_LENGTH = 20
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"

# Tokens with no digit or camelCase boundary are treated as prose, unless they are all letters of the same case.
_NON_PROSE_PATTERN = r"[0-9]|[a-z][A-Z]|^[a-z]+$|^[A-Z]+$"


def _rule_matches(rule_index: int, rule: _Rule) -> Column:
    """Return the rule's matches, each with its ``token`` and ``stride`` (its end relative to the previous end)."""

    def is_secret(token: Column) -> Column:
        value = (
            F.regexp_extract(token, rule.pattern, rule.group) if rule.group else token
        )
        return F.length(value) >= rule.min_length

    strides = F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    return F.zip_with(
        strides,
        F.regexp_extract_all("text", F.lit(rule.pattern), 0),
        lambda stride, token: F.struct(
            F.lit(rule_index).alias("rule"),
            F.when(is_secret(token), rule.kind).alias("kind"),
            F.length(stride).alias("stride"),
            token.alias("token"),
        ),
    )


def _find_matches(docs: DataFrame, min_bits: float) -> DataFrame:
    """Return one row per match, indexed by ``number``. Documents with no matches get one row with a null index."""
    text = F.col("text")
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        _ASSIGNMENT_RULE.pattern
    )
    min_length = min(
        min_token_length(alphabet, min_bits) for alphabet in ENCODINGS.values()
    )
    # Also match alphanumeric runs, since a key may be embedded in a path or a prefixed name.
    random_rules = [
        _Rule(RANDOM_KIND, f"{charset}{{{min_length},}}")
        for charset in (_KEY_CHAR_PATTERN, "[A-Za-z0-9]")
    ]
    matches = F.concat(
        *(
            _rule_matches(i, rule)
            for i, rule in enumerate([*_KNOWN_FORMAT_RULES, *random_rules])
        )
    )
    has_long_token = text.rlike(
        f"{_KEY_CHAR_PATTERN}{{{min(min_length, _ACCESS_KEY_LENGTH)}}}"
    )
    exploded_matches = F.posexplode_outer(
        F.when(has_assignment | has_long_token, matches)
    )
    return (
        docs.select(document_key(), document_text())
        .select("doc", exploded_matches.alias("number", "match"))
        .select("doc", "number", "match.*")
    )


def _resolve_match_offsets(matches: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy("doc", "rule").orderBy("number")
    return (
        matches.filter(F.col("number").isNotNull())
        .distinct()
        .withColumn("end", F.sum("stride").over(cumulative_window))
        .filter(F.col("kind").isNotNull())
        .select(
            "doc",
            "kind",
            (F.col("end") - F.length("token")).alias("start"),
            "end",
            "token",
        )
    )


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, min_bits: float = 96
) -> DataFrame:
    """Return one row per document with ``doc_id`` and the ``spans`` (``kind``, ``start``, ``end``) of its secrets.

    * ``assign``: a password, secret, token or API key assigned a value of at least 6 characters.
      The span extends from the keyword to the end of the value.
    * ``access``: a cloud access key id, ``AKIA`` followed by at least 16 uppercase letters or digits.
    * ``hex``: 24 or more lowercase hexadecimal digits.
    * ``random``: a token that is long enough to encode ``min_bits`` and passes the tests in
      :mod:`mostrador.llm.randomness` at ``false_discovery_rate``. Capitalized words and delimited
      phrases with no digit or camelCase boundary are not tested.

    Offsets are zero-based, end-exclusive and measured in code points. Kinds are detected independently,
    so spans may overlap; they are sorted by start, then by kind in the order above. Null and empty texts
    have no spans. Duplicate rows are tested once, and each gets the same result.
    """
    with Scratch(docs.sparkSession) as scratch:
        matches = scratch.keep(_find_matches(docs, min_bits))
        spans = scratch.keep(_resolve_match_offsets(matches))
        candidates = spans.filter(
            (F.col("kind") == RANDOM_KIND) & F.col("token").rlike(_NON_PROSE_PATTERN)
        ).distinct()
        random_tokens = filter_random_tokens(
            scratch.keep(with_p_values(candidates, min_bits)), false_discovery_rate
        )
        secrets = spans.filter(F.col("kind") != RANDOM_KIND).unionByName(
            random_tokens, allowMissingColumns=True
        )

        sort_key = F.struct(
            "start",
            F.array_position(F.lit(list(SECRET_KINDS)), F.col("kind")),
            "end",
            "kind",
        )
        sorted_spans = F.transform(
            F.sort_array(F.collect_list(sort_key)),
            lambda span: F.struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            ),
        )
        documents = matches.filter(F.coalesce("number", F.lit(0)) == 0).select("doc")
        result = documents.join(
            secrets.groupBy("doc").agg(sorted_spans.alias("spans")), "doc", "left"
        )
        return materialize(
            result.select("doc.doc_id", F.coalesce("spans", F.array()).alias("spans"))
        )
