"""Silver transformations from raw strings to typed purchases, customers, products and lines. Nothing is written."""

from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.functions import retail
from mostrador.functions.months import month_start
from mostrador.functions.parsing import parse_date, parse_decimal, parse_integer
from mostrador.functions.text import (
    default_if_blank,
    full_name,
    normalize_code,
    trim_text,
)
from mostrador.operators.columns import (
    Columns,
    TypedField,
    drop_null_keys,
    typed_columns,
)
from mostrador.operators.dedup import latest_per_key, first_per_key
from mostrador.operators.joins import adaptive_skew_join
from mostrador.schemas import CATEGORY_COLUMNS, LINES_SCHEMA, PURCHASES_SCHEMA

# Sentinel values that point-of-sale systems send as the ship date of an unshipped purchase.
NOT_SHIPPED_MARKERS = ("NaN", '"NaN"')

_parse_small_integer = partial(parse_integer, data_type="int")

# Fields whose type conversion can fail. Each source system uses its own date format.
PURCHASE_TYPE_RULES = {
    "venta_id": TypedField("venta_id", parse_integer),
    "estado": TypedField("estado", _parse_small_integer),
    "cliente_id": TypedField("cliente_code", retail.customer_id),
    "fecha_orden": TypedField("fecha_orden", partial(parse_date, layout="yyyy-MM-dd")),
    "fecha_entrega": TypedField(
        "fecha_entrega", partial(parse_date, layout="dd/MM/yyyy")
    ),
    "fecha_envio": TypedField(
        "fecha_envio", partial(parse_date, layout="dd-MM-yy"), NOT_SHIPPED_MARKERS
    ),
}
LINE_TYPE_RULES = {
    "detalle_id": TypedField("detalle_id", parse_integer),
    "unidades": TypedField("unidades", _parse_small_integer),
    "precio_unitario": TypedField("precio_unitario", parse_decimal),
    "oferta_id": TypedField("oferta_id", _parse_small_integer),
}

# Ordering for customer deduplication: latest order date, then highest sale id, then greatest string values.
CUSTOMER_RECENCY_COLUMNS = (
    "fecha_orden",
    "venta_id",
    "cliente_code",
    "nombres",
    "apellidos",
    "tipo_cliente",
)


@lru_cache(maxsize=4)
def _build_purchase_expressions(
    _application: str, strict: bool
) -> tuple[Columns, Columns]:
    """Return the type conversion expressions, and the normalized and derived columns to apply after them.

    Building these takes thousands of JVM calls, so they are cached per Spark application.
    """
    shipping_days = retail.shipping_days("estado", "fecha_envio", "fecha_orden")
    return typed_columns(PURCHASE_TYPE_RULES, strict), {
        "periodo": month_start("fecha_orden"),
        "dias_envio": shipping_days,
        "grupo_dias_envio": retail.shipping_band(shipping_days),
        "factura": normalize_code("factura"),
        "vendedor": default_if_blank("vendedor", retail.UNKNOWN_SELLER),
        "departamento": trim_text("departamento"),
        "metodo_pago": trim_text("metodo_pago"),
    }


@lru_cache(maxsize=4)
def _build_line_expressions(_application: str, strict: bool) -> tuple[Columns, Columns]:
    return typed_columns(LINE_TYPE_RULES, strict), {
        "producto": trim_text("producto"),
        "subtotal": retail.line_subtotal("unidades", "precio_unitario"),
        **{name: normalize_code(name) for name in ("factura", *CATEGORY_COLUMNS)},
    }


def parse_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean and cast purchases, preserving the row count. Columns without a rule pass through."""
    typed, derived = _build_purchase_expressions(
        raw.sparkSession.sparkContext.applicationId, strict
    )
    return raw.withColumns(typed).withColumns(derived)


def parse_line_ids(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse only ``detalle_id``, so lines can be filtered by id before the cost of parsing the other columns."""
    typed, _ = _build_line_expressions(
        raw.sparkSession.sparkContext.applicationId, strict
    )
    return raw.withColumn("detalle_id", typed["detalle_id"])


def parse_line_values(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and derive the remaining columns: the step of :func:`parse_lines` after :func:`parse_line_ids`."""
    typed, derived = _build_line_expressions(
        lines.sparkSession.sparkContext.applicationId, strict
    )
    return lines.withColumns(
        {name: expr for name, expr in typed.items() if name != "detalle_id"}
    ).withColumns(derived)


def parse_lines(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Clean and cast lines and add subtotals, preserving the row count. Columns without a rule pass through."""
    return parse_line_values(parse_line_ids(raw, strict), strict)


def build_silver_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    return parse_purchases(raw, strict).select(*PURCHASES_SCHEMA)


def get_latest_purchase_per_customer(typed_purchases: DataFrame) -> DataFrame:
    candidates = drop_null_keys(typed_purchases, ["cliente_id"]).select(
        "cliente_id", *CUSTOMER_RECENCY_COLUMNS
    )
    return latest_per_key(candidates, ["cliente_id"], CUSTOMER_RECENCY_COLUMNS)


def derive_customer_attributes(
    latest_purchases: DataFrame, truncate_documents: bool = False
) -> DataFrame:
    document = retail.pad_document(
        retail.customer_document("cliente_code"), truncate=truncate_documents
    )
    return latest_purchases.select(
        "cliente_id",
        retail.classify_document(document).alias("tipo_documento"),
        document.alias("num_documento"),
        full_name("nombres", "apellidos").alias("nombre_completo"),
        normalize_code("tipo_cliente").alias("tipo_cliente"),
    )


def build_silver_customers(
    typed_purchases: DataFrame, truncate_documents: bool = False
) -> DataFrame:
    """Return one row per customer, with attributes from their latest purchase."""
    return derive_customer_attributes(
        get_latest_purchase_per_customer(typed_purchases), truncate_documents
    )


def get_first_line_per_product_variant(
    raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Pre-aggregate lines for :func:`product_catalog`: the lowest line id per raw product name and categories.

    Spark uses a hash aggregate for a numeric minimum, but needs a sort to find the minimum row.
    Pre-aggregating avoids sorting all the lines, and each variant is normalized only once.
    """
    typed, derived = _build_line_expressions(
        raw.sparkSession.sparkContext.applicationId, strict
    )
    group_columns = ("producto", *CATEGORY_COLUMNS)
    first_lines = raw.groupBy(*group_columns).agg(
        F.min(typed["detalle_id"]).alias("detalle_id")
    )
    return first_lines.withColumns({name: derived[name] for name in group_columns})


def product_catalog(typed_lines: DataFrame) -> DataFrame:
    """Return one row per product name, with the category of its first line. Product ids are not assigned yet."""
    product_lines = drop_null_keys(typed_lines, ["producto"])
    order_by = ["detalle_id", *CATEGORY_COLUMNS]
    return first_per_key(
        product_lines.select("producto", *order_by), ["producto"], order_by
    ).drop("detalle_id")


def build_product_id_lookup(products: DataFrame) -> DataFrame:
    """Map each product name to its id. A legacy dimension may have duplicate names; the lowest id is used."""
    return products.groupBy("producto").agg(F.min("producto_id").alias("producto_id"))


def named_lines(typed_lines: DataFrame) -> DataFrame:
    """Drop lines without a product name and select only the line schema's columns, excluding ``producto_id``."""
    return drop_null_keys(typed_lines, ["producto"]).select(
        [name for name in LINES_SCHEMA if name != "producto_id"]
    )


def build_silver_lines(typed_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``producto_id`` to :func:`named_lines` by joining on the product name."""
    return adaptive_skew_join(
        named_lines(typed_lines), build_product_id_lookup(products), ["producto"]
    ).select(*LINES_SCHEMA)
