SELECT
    raw.fecha_carga::DATE AS arrival_day,
    tipo_compra,
    CASE
        WHEN periodo IS NULL THEN 'undated'
        WHEN periodo < date_trunc('month', raw.fecha_carga) - INTERVAL 2 MONTH THEN 'late'
        WHEN periodo > date_trunc('month', raw.fecha_carga) THEN 'early'
        ELSE 'accepted'
    END AS route,
    count(*) AS message_count,
    min(periodo) AS oldest_periodo
FROM @typed_purchases(compras_raw=compras_feed)
GROUP BY ALL
