"""Strict parsing of numbers and dates from strings. Malformed values become null.

A plain cast is too lenient (it accepts tabs, ``Infinity``, ``2025-6`` or ``1d``) and depends on
the session's ANSI and time parser settings, so each value is validated against a regex first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Fast path for typical decimals, which are too short to overflow and so need only one cast.
_SHORT_DECIMAL = r"-?[0-9]{1,300}+(?:\.[0-9]*)?"


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``; ``5.0`` is not a valid integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_whole(_INTEGER)), trimmed.try_cast(data_type))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point and exponent as a double."""
    trimmed = F.trim(text)
    number = trimmed.try_cast("double")
    is_finite = trimmed.rlike(_whole(_DECIMAL)) & (F.abs(number) < float("inf"))
    return F.when(trimmed.rlike(_whole(_SHORT_DECIMAL)) | is_finite, number)


def parse_date(text: ColumnOrName, layout: str) -> Column:
    """Parse a valid, zero-padded date using a ``layout`` of ``dd``, ``MM`` and ``yyyy`` or ``yy``.

    Two-digit years map to 2000 through 2099.
    """
    trimmed = F.trim(text)
    year_token = "yyyy" if "yyyy" in layout else "yy"
    if not all(layout.count(token) == 1 for token in (year_token, "MM", "dd")):
        raise ValueError(f"date layout {layout!r} needs one year, one MM and one dd")

    def extract_field(token: str) -> Column:
        return F.substring(trimmed, layout.index(token) + 1, len(token))

    pattern = re.escape(layout).replace("yyyy", "(?!0000)yyyy")
    pattern = re.sub("[yMd]", "[0-9]", pattern)
    full_year = (
        extract_field(year_token)
        if year_token == "yyyy"
        else F.concat(F.lit("20"), extract_field(year_token))
    )
    iso = (
        trimmed
        if layout == "yyyy-MM-dd"
        else F.concat_ws("-", full_year, extract_field("MM"), extract_field("dd"))
    )
    return F.when(trimmed.rlike(_whole(pattern)), iso.try_cast("date"))
