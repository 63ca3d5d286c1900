-- The fact with product names for ids.
SELECT periodo, p.* EXCLUDE (periodo, dias_envio), detalle_id, producto, unidades, subtotal
FROM @silver_purchases_full AS p JOIN @named_lines USING (factura)
