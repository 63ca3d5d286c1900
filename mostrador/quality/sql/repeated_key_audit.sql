WITH purchases AS @silver_purchases_full, lines AS @named_lines
SELECT * FROM (
    SELECT 'venta_id' AS key_name, venta_id::VARCHAR AS key_value,
           count(*) AS row_count, count(DISTINCT purchases) AS variant_count
    FROM purchases GROUP BY venta_id
    UNION ALL
    SELECT 'factura', factura, count(*), count(DISTINCT purchases) FROM purchases GROUP BY factura
    UNION ALL
    SELECT 'detalle_id', detalle_id::VARCHAR, count(*), count(DISTINCT lines) FROM lines GROUP BY detalle_id
)
WHERE key_value IS NOT NULL AND row_count >= 2
