SELECT
    venta_id, factura, fecha_orden, fecha_envio, estado, dias_envio, grupo_dias_envio, periodo,
    count(*) OVER (PARTITION BY venta_id) AS message_count
FROM @typed_purchases(compras_raw=compras_feed)
WHERE venta_id IS NOT NULL AND estado BETWEEN 1 AND 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY venta_id
    ORDER BY
        estado DESC, raw.fecha_carga DESC,
        factura DESC NULLS LAST, fecha_orden DESC NULLS LAST, fecha_envio DESC NULLS LAST
)
