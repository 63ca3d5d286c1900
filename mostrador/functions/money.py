"""Aggregations for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName, as_column

_PARTS_PER_CENT = 1e6


def whole_cents(amount: ColumnOrName) -> Column:
    """Convert to the nearest whole number of cents, as a double that sums without floating-point error."""
    return F.rint(as_column(amount) * 100)


def _sum_cents(amount: ColumnOrName) -> Column:
    """Sum amounts in cents, independently of row order.

    A plain sum of doubles is order-dependent, which can shift a total by a cent or change a rank.
    Whole cents and millionths of a cent are therefore summed separately. Both are integers, so the
    total is exact up to 2**53 cents, without the cost of decimal arithmetic.
    """
    cents = whole_cents(amount)
    microcents = F.rint((as_column(amount) * 100 - cents) * _PARTS_PER_CENT)
    return F.sum(cents) + F.sum(microcents) / _PARTS_PER_CENT


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts without rounding, for use as a partial aggregate."""
    return _sum_cents(amount) / 100


def money_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, then round half up to cents; null if there are none."""
    return F.round(_sum_cents(amount)) / 100
