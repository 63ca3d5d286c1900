WITH messages AS (
    SELECT
        venta_id,
        estado,
        raw.fecha_carga AS arrived,
        min(raw.fecha_carga) OVER (PARTITION BY venta_id) + INTERVAL 168 HOUR AS deadline
    FROM @typed_purchases(compras_raw=compras_feed)
    WHERE venta_id IS NOT NULL
)
SELECT venta_id, min(arrived)::DATE AS first_seen_day, max(estado) AS highest_status
FROM messages
WHERE arrived <= deadline AND deadline < (SELECT max(fecha_carga) FROM compras_feed)
GROUP BY venta_id
HAVING count(*) FILTER (estado IN (4, 5)) = 0
