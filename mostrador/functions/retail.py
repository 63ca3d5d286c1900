"""Business rules for customers, stores, shipping and line items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mostrador.functions import ColumnOrName, as_column
from mostrador.functions.parsing import parse_integer

# Purchase status codes.
PLACED, PAID, PACKED, CANCELLED, SHIPPED = STATUSES = (1, 2, 3, 4, 5)

# Shipping band labels used by dashboards, and the inclusive upper bounds of the first two bands.
FAST_BAND = "[0 - 3 días]"
MEDIUM_BAND = "[4 - 7 días]"
SLOW_BAND = "[más de 8 días]"
FAST_DAYS, MEDIUM_DAYS = 3, 7

# A personal ID (DNI) has 8 characters. A tax ID (RUC) has 11 and starts with 10 or 20.
PERSONAL_ID_LENGTH = 8
TAX_ID_LENGTH = 11
TAX_ID_PREFIXES = ("10", "20")

UNKNOWN_SELLER = "No Identificado"
WALK_IN_CUSTOMER = 1


def customer_id(code: ColumnOrName) -> Column:
    """Parse the id before the first dash of a ``<customer id>-<document>`` code."""
    return parse_integer(F.substring_index(code, "-", 1))


def customer_document(code: ColumnOrName) -> Column:
    """Extract the document number after a customer code's last dash, or the whole code if it has none."""
    return F.trim(F.substring_index(code, "-", -1))


def pad_document(document: ColumnOrName, truncate: bool = False) -> Column:
    """Left-pad a document number to restore the leading zeros that spreadsheets drop.

    Longer values are unchanged by default. ``truncate`` shortens them as legacy loads did, which
    makes every tax ID look like a personal ID.
    """
    padded = F.lpad(document, PERSONAL_ID_LENGTH, "0")
    if truncate:
        return padded
    return F.when(F.length(document) < PERSONAL_ID_LENGTH, padded).otherwise(
        as_column(document)
    )


def classify_document(document: ColumnOrName) -> Column:
    """Classify as ``DNI``, ``RUC10`` or ``RUC20`` by length and prefix, else null. Digits aren't validated."""
    length = F.length(document)
    prefix = F.substring(document, 1, 2)
    is_tax_id = (length == TAX_ID_LENGTH) & prefix.isin(*TAX_ID_PREFIXES)
    return F.when(is_tax_id, F.concat(F.lit("RUC"), prefix)).when(
        length == PERSONAL_ID_LENGTH, "DNI"
    )


def store_from_file(file_name: ColumnOrName) -> Column:
    """Stores name their files after themselves: ``Plaza Sur.v2.csv`` is from ``Plaza Sur``."""
    return F.substring_index(file_name, ".", 1)


def shipping_days(
    status: ColumnOrName, ship_date: ColumnOrName, order_date: ColumnOrName
) -> Column:
    """Return days from order to shipment for shipped purchases; negative if shipment precedes the order."""
    return F.when(as_column(status) == SHIPPED, F.datediff(ship_date, order_date))


def shipping_band(days: ColumnOrName) -> Column:
    """Bucket days into bands. Negative days fall in the first, and exactly 8 in the last despite its label."""
    days = as_column(days)
    return (
        F.when(days > MEDIUM_DAYS, SLOW_BAND)
        .when(days > FAST_DAYS, MEDIUM_BAND)
        .when(days.isNotNull(), FAST_BAND)
    )


def line_subtotal(units: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Return the unrounded line subtotal. The unit price is the price paid, so no promotion is applied."""
    return as_column(units) * as_column(unit_price)
