WITH days AS (
    SELECT cliente_id, fecha_orden, upper(trim(raw.tipo_cliente, ' ')) AS tipo_cliente
    FROM @typed_purchases
    WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL AND trim(raw.tipo_cliente, ' ') <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cliente_id, fecha_orden ORDER BY venta_id DESC NULLS LAST, tipo_cliente DESC
    )
), starts AS (
    SELECT * FROM days
    QUALIFY tipo_cliente IS DISTINCT FROM lag(tipo_cliente) OVER (PARTITION BY cliente_id ORDER BY fecha_orden)
)
SELECT
    cliente_id,
    (row_number() OVER history)::INTEGER AS version_number,
    tipo_cliente,
    fecha_orden AS valid_from,
    lead(fecha_orden) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY cliente_id ORDER BY fecha_orden)
