"""Randomness tests, as column expressions, that distinguish generated keys from words and identifiers.

Each test's null hypothesis is that the token was drawn uniformly from the alphabet of its encoding
(Knuth, The Art of Computer Programming, 3.3.2). A token is considered random if no test rejects it.
"""

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The alphabet of each encoding, smallest first, with symbols ordered by value.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# P-values are rounded up into log-scale bins, this many per power of ten, down to 1e-12.
_BINS_PER_DECADE = 20
_MIN_P_VALUE = 1e-12

# A third of the alphabet, but about two thirds of letter occurrences in European languages.
_COMMON_LETTERS = "aehinorst"

# A larger encoding is plausible if at least this fraction of its keys use only the token's alphabet.
_PLAUSIBLE_SHARE = 1e-3


def min_token_length(symbols: str, min_bits: float) -> int:
    """Return the minimum length for a token over ``symbols`` to encode ``min_bits``.

    The result is at least 2, so that adjacent symbols can be tested. Larger alphabets are considered
    because short keys often lack their encoding's distinctive symbols, such as + and / in base64.
    """
    min_lengths = {
        alphabet: max(math.ceil(min_bits / math.log2(len(alphabet))), 2)
        for alphabet in ENCODINGS.values()
    }
    return min(
        length
        for alphabet, length in min_lengths.items()
        if set(symbols) <= set(alphabet)
        and (len(symbols) / len(alphabet)) ** length >= _PLAUSIBLE_SHARE
    )


def _infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet containing every symbol in the token, or null if there is none."""
    return F.coalesce(
        *(
            F.when(~token.rlike(f"[^{re.escape(symbols)}]"), symbols)
            for symbols in ENCODINGS.values()
        )
    )


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) to within 0.3% (Börjesson and Sundberg, 1979)."""
    tail = (
        F.exp(-z * z / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
    )
    return F.when(z >= 0, tail).otherwise(1 - tail)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _uniformity_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of Pearson's chi-squared statistic on symbol counts.

    Most counts are zero for a short token, so the usual degrees of freedom are inaccurate. They are
    instead fitted to the statistic's first three exact moments before the Wilson-Hilferty transform.
    """
    n = F.length(token).cast("double")
    k = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: n - F.length(F.replace(token, symbol, F.lit(""))),
    )
    chi_squared = _total(F.transform(counts, lambda count: count * count)) * k / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    dof = 2 * variance * (n / (2 * n + k - 6)) ** 2
    ratio = 1 + (chi_squared - (k - 1)) * F.sqrt(2 / (variance * dof))
    return (F.cbrt(ratio) - 1 + 2 / (9 * dof)) / F.sqrt(2 / (9 * dof))


def _adjacent_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return F.zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda x, y: x * y
    )


def _runs_z_score(values: Column) -> Column:
    """Return the z-score of the number of runs above and below the alphabet's midpoint."""
    n_pairs = F.size(values) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(values), lambda product: product < 0)
    )
    return (sign_changes - n_pairs / 2) / F.sqrt(n_pairs / 4)


def _serial_correlation_z_score(values: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of symbol values."""
    variance = (F.length(alphabet) ** 2 - 1) / 12
    return _total(_adjacent_products(values)) / variance / F.sqrt(F.size(values) - 1)


def _common_letters_z_score(token: Column, alphabet: Column) -> Column:
    """Return the z-score of the common-letter count, or null if the alphabet lacks any of those letters."""
    other_chars_pattern = f"(?i)[^{_COMMON_LETTERS}]"
    n = F.length(token)
    count = F.length(F.regexp_replace(token, other_chars_pattern, ""))
    p = F.length(F.regexp_replace(alphabet, other_chars_pattern, "")) / F.length(
        alphabet
    )
    return F.when(
        F.length(alphabet) >= len(ascii_lowercase),
        (count - n * p) / F.sqrt(n * p * (1 - p)),
    )


def with_p_values(tokens: DataFrame, min_bits: float) -> DataFrame:
    """Replace each ``token`` with its ``alphabet``, ``length_band`` and combined ``p_value``.

    Tokens that match no known encoding or are too short to encode ``min_bits`` are dropped. The
    applicable tests are combined with Simes's method, which is valid even though they are correlated.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    values = F.col("values")
    centred = F.transform(
        F.split(token, ""),
        lambda s: F.position(s, alphabet) - (F.length(alphabet) + 1) / 2,
    )
    z_scores = {
        "uniformity": _uniformity_z_score(token, alphabet),
        "runs": F.abs(_runs_z_score(values)),
        "serial": F.abs(_serial_correlation_z_score(values, alphabet)),
        "letters": _common_letters_z_score(token, alphabet),
    }
    n_tails = {"uniformity": 1, "runs": 2, "serial": 2, "letters": 1}
    p_values = F.array_compact(
        F.array(*(n_tails[name] * _normal_tail(F.col(name)) for name in z_scores))
    )
    n_tests = len(z_scores) - F.col("letters").isNull().cast("int")
    combined = F.array_min(
        F.transform(F.sort_array(p_values), lambda p, rank: p * n_tests / (rank + 1))
    )
    min_length = F.coalesce(
        *(
            F.when(alphabet == symbols, min_token_length(symbols, min_bits))
            for symbols in ENCODINGS.values()
        )
    )
    return (
        tokens.withColumn("alphabet", _infer_alphabet(token))
        .filter(F.length(token) >= min_length)
        .withColumn("values", centred)
        .withColumns(z_scores)
        .withColumns(
            {
                "length_band": F.floor(F.log2(F.length(token))),
                "p_value": F.least(combined, F.lit(1.0)),
            }
        )
        .drop("token", "values", *z_scores)
    )


def filter_random_tokens(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep rows from :func:`with_p_values` for which the Benjamini-Hochberg procedure does not reject randomness.

    A discovery is a non-random token, so the rate bounds the expected fraction of truly random
    tokens among those dropped. The procedure runs over the whole table, stratified by encoding and
    log2 length band, since test power depends on both. P-values are counted per bin instead of
    sorted, so each stratum has at most 241 rows and yields one cutoff.
    """
    stratum_keys = ["alphabet", "length_band"]
    p_value_bin = F.floor(
        -F.log10(F.greatest("p_value", F.lit(_MIN_P_VALUE))) * _BINS_PER_DECADE
    )
    window = Window.partitionBy(*stratum_keys)
    cumulative_fraction = F.sum("count").over(window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(window)
    cutoffs = (
        scored_tokens.groupBy(*stratum_keys, p_value_bin.alias("step"))
        .count()
        .withColumn("bound", false_discovery_rate * cumulative_fraction)
        .filter(F.pow(10.0, -F.col("step") / _BINS_PER_DECADE) <= F.col("bound"))
        .groupBy(*stratum_keys)
        .agg(F.min("step").alias("cutoff"))
    )
    return (
        scored_tokens.join(F.broadcast(cutoffs), stratum_keys, "left")
        .filter(F.col("cutoff").isNull() | (p_value_bin < F.col("cutoff")))
        .drop("cutoff")
    )
