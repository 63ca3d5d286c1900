WITH visits AS (
    SELECT DISTINCT cliente_id, fecha_orden, venta_id, tipo_compra, periodo
    FROM @silver_purchases_full
    WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL
), moves AS (
    SELECT
        *,
        lag(tipo_compra) OVER history AS from_channel,
        fecha_orden - lag(fecha_orden) OVER history AS gap
    FROM visits
    WINDOW history AS (PARTITION BY cliente_id ORDER BY fecha_orden, venta_id NULLS LAST, tipo_compra)
)
SELECT
    periodo,
    from_channel,
    tipo_compra AS to_channel,
    count(*) AS move_count,
    count(DISTINCT cliente_id) AS customer_count,
    avg(gap) AS average_gap_days
FROM moves
WHERE gap IS NOT NULL
GROUP BY ALL
