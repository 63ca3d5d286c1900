-- The line table without product ids.
SELECT detalle_id, factura, oferta_id, producto, unidades, precio_unitario, subtotal
FROM @typed_lines
WHERE producto IS NOT NULL
