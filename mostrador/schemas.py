"""Warehouse table schemas. Column names are in Spanish because existing dashboards depend on them.

Source ids are 64-bit, because a large retailer would overflow 32 bits.
"""

LOADED_AT = "fecha_carga"
UPDATED_AT = "fecha_actualizacion"

# Fields sent by point-of-sale terminals and the web shop, in standard file order.
PURCHASE_FIELDS = (
    "venta_id",
    "factura",
    "fecha_orden",
    "fecha_entrega",
    "fecha_envio",
    "estado",
    "cliente_code",
    "tipo_cliente",
    "nombres",
    "apellidos",
    "vendedor",
    "departamento",
    "metodo_pago",
    "subtotal",
)
LINE_FIELDS = (
    "detalle_id",
    "factura",
    "categoria",
    "subcategoria",
    "producto",
    "unidades",
    "precio_unitario",
    "oferta_id",
)

PURCHASE_TEXT_SCHEMA = dict.fromkeys((*PURCHASE_FIELDS, "tipo_compra"), "string")
LINE_TEXT_SCHEMA = dict.fromkeys((*LINE_FIELDS, "nombre_archivo"), "string")
BRONZE_PURCHASES_SCHEMA = PURCHASE_TEXT_SCHEMA | {LOADED_AT: "timestamp"}
BRONZE_LINES_SCHEMA = LINE_TEXT_SCHEMA | {LOADED_AT: "timestamp"}

# Typed entity schemas. The stored tables also have a last-updated timestamp.
PURCHASES_SCHEMA = {
    "venta_id": "bigint",
    "factura": "string",
    "tipo_compra": "string",
    "fecha_orden": "date",
    "fecha_entrega": "date",
    "fecha_envio": "date",
    "estado": "int",
    "cliente_id": "bigint",
    "vendedor": "string",
    "departamento": "string",
    "metodo_pago": "string",
    "dias_envio": "int",
    "grupo_dias_envio": "string",
    "periodo": "date",
}
CUSTOMERS_SCHEMA = {
    "cliente_id": "bigint",
    "tipo_documento": "string",
    "num_documento": "string",
    "nombre_completo": "string",
    "tipo_cliente": "string",
}
PRODUCTS_SCHEMA = {
    "producto_id": "bigint",
    "producto": "string",
    "categoria": "string",
    "subcategoria": "string",
}
CATEGORY_COLUMNS = ("categoria", "subcategoria")
LINES_SCHEMA = {
    "detalle_id": "bigint",
    "factura": "string",
    "oferta_id": "int",
    "producto_id": "bigint",
    "producto": "string",
    "unidades": "int",
    "precio_unitario": "double",
    "subtotal": "double",
}

# Each fact row combines a purchase, excluding its exact shipping days, with one of its lines.
FACT_PURCHASE_SCHEMA = {"periodo": "date"} | {
    name: data_type
    for name, data_type in PURCHASES_SCHEMA.items()
    if name != "dias_envio"
}
FACT_LINE_SCHEMA = {
    name: LINES_SCHEMA[name]
    for name in ("detalle_id", "producto_id", "unidades", "subtotal")
}
FACT_SCHEMA = FACT_PURCHASE_SCHEMA | FACT_LINE_SCHEMA
# Fact schema with product names instead of product ids, which are not stable across loads.
FACT_WITH_PRODUCT_NAME_SCHEMA = FACT_PURCHASE_SCHEMA | {
    name: LINES_SCHEMA[name]
    for name in ("detalle_id", "producto", "unidades", "subtotal")
}

MONTHLY_REPORT_SCHEMA = {
    "periodo": "date",
    "total_invoices": "bigint",
    "total_sales": "double",
}


def with_updated_at_field(schema: dict[str, str]) -> dict[str, str]:
    return schema | {UPDATED_AT: "timestamp"}
