SELECT
    raw.fecha_carga::DATE AS arrival_day,
    hour(raw.fecha_carga)::INTEGER AS arrival_hour,
    tipo_compra,
    count(*) AS message_count,
    count(*) FILTER (estado = 1) AS placed_count,
    count(*) FILTER (estado = 5) AS shipped_count,
    count(*) FILTER (venta_id IS NULL OR estado IS NULL) AS unreadable_count
FROM @typed_purchases(compras_raw=compras_feed)
GROUP BY ALL
