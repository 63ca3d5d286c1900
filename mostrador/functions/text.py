"""Free-text cleaning. Trimming removes leading and trailing spaces only; tabs and other whitespace are kept."""

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName

# Word boundary inside a camel-case name. The pattern behaves the same in Python and Java.
_WORD_START = r"(?<=[a-z0-9])(?=[A-Z])"


def _with_null_pushdown(text: ColumnOrName, cleaned: Column) -> Column:
    """Wrap ``cleaned`` so that Spark can evaluate null checks against the raw ``text``.

    Joins add a null check on the join key. This lets it be pushed down to the scan and avoids cleaning twice.
    """
    return F.when(F.isnotnull(text), F.coalesce(cleaned, F.lit("")))


def trim_text(text: ColumnOrName) -> Column:
    return _with_null_pushdown(text, F.trim(text))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and upper-case so that inconsistently formatted codes compare equal."""
    return _with_null_pushdown(text, F.upper(F.trim(text)))


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the value is null, empty or all spaces. The result is never null."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def null_sentinels(text: ColumnOrName, sentinels: Sequence[str]) -> Column:
    """Trim and replace the given sentinel values with null. Matching is case-sensitive."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin(*sentinels), trimmed)


def default_if_blank(text: ColumnOrName, default: str) -> Column:
    return F.coalesce(null_sentinels(text, [""]), F.lit(default))


def proper_case(text: ColumnOrName) -> Column:
    """Trim, capitalize the first letter of each space-separated word and lower-case the rest."""
    return F.initcap(F.trim(text))


def full_name(given_name: ColumnOrName, family_name: ColumnOrName) -> Column:
    """Concatenate both names in proper case. Return null rather than a partial name if either is null."""
    return F.concat(proper_case(given_name), F.lit(" "), proper_case(family_name))


def snake_case(name: str) -> str:
    """Convert to snake case: ``VentaID`` and ``ventaId`` give ``venta_id``; ``IDVenta`` gives ``idventa``."""
    return re.sub(_WORD_START, "_", name).lower()


def snake_case_text(name: ColumnOrName) -> Column:
    """Apply the :func:`snake_case` conversion to the values of a column."""
    return F.lower(F.regexp_replace(name, _WORD_START, "_"))


def fold_text(text: ColumnOrName) -> Column:
    """Normalize text for matching: apply NFKD, strip accents, lower-case and collapse whitespace.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every line item.
    """

    @F.pandas_udf("string")
    def decompose(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFKD")

    unaccented = F.lower(F.regexp_replace(decompose(text), r"\p{M}+", ""))
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))
