SELECT
    periodo, factura, fecha_orden, tipo_compra, departamento,
    cliente_id, nombre_completo, tipo_documento, tipo_cliente,
    detalle_id, producto, categoria, subcategoria, unidades, subtotal
FROM @named_fact
JOIN @product_catalog USING (producto)
LEFT JOIN @silver_customers_full USING (cliente_id)
