"""Calendar month helpers. A month is represented by its first day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName, as_column


def date_literal(day: date) -> Column:
    """Build a date literal via a string cast, because ``lit`` fails on the data's mistyped years below 1000."""
    return F.lit(day.isoformat()).cast("date")


def month_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since year 0, for month differences and window range frames."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def shift_month(day: date, months: int) -> date:
    """Add ``months`` months to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def trailing_months(day: date, count: int) -> list[date]:
    """Return the ``count`` months ending with the month of ``day``, oldest first."""
    return [shift_month(day, offset) for offset in range(1 - count, 1)]


def in_months(month: ColumnOrName, months: Iterable[date | None]) -> Column:
    """Build an IN predicate from literals to allow partition pruning. None matches a null month."""
    months = list(months)
    column = as_column(month)
    is_in_months = column.isin([date_literal(day) for day in months if day is not None])
    return (
        is_in_months | column.isNull()
        if None in months
        else is_in_months & column.isNotNull()
    )
