WITH messages AS (SELECT DISTINCT * EXCLUDE (fecha_carga) FROM compras_feed)
SELECT * FROM @silver_purchases_full(compras_raw=messages)
