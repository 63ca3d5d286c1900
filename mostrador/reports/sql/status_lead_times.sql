WITH reached AS (
    SELECT venta_id, tipo_compra, estado, min(raw.fecha_carga) AS since
    FROM @typed_purchases(compras_raw=compras_feed)
    GROUP BY ALL
), steps(step, first_status, last_status) AS (
    VALUES ('payment', 1, 2), ('packing', 2, 3), ('shipping', 3, 5), ('cancellation', 1, 4)
), spans AS (
    SELECT a.since, a.tipo_compra, step, date_sub('second', a.since, b.since) AS seconds
    FROM steps
    JOIN reached AS a ON a.estado = first_status
    JOIN reached AS b ON b.estado = last_status AND b.venta_id = a.venta_id AND b.tipo_compra = a.tipo_compra
)
SELECT
    date_trunc('month', since)::DATE AS start_month,
    tipo_compra,
    step,
    count(*) AS purchase_count,
    count(*) FILTER (seconds < 0) AS overtaken_count,
    avg(seconds) FILTER (seconds >= 0) / 3600 AS average_hours,
    max(seconds) FILTER (seconds >= 0) / 3600 AS max_hours
FROM spans
GROUP BY ALL
