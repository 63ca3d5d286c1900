SELECT
    periodo,
    tipo_compra,
    count(*) AS purchase_count,
    count(*) FILTER (fecha_envio < fecha_orden) AS shipped_before_order,
    count(*) FILTER (fecha_entrega < fecha_envio) AS delivered_before_shipping,
    count(*) FILTER (estado = 5 AND fecha_envio IS NULL) AS shipped_without_date,
    count(*) FILTER (estado <> 5 AND fecha_envio IS NOT NULL) AS dated_but_unshipped,
    count(*) FILTER (
        fecha_orden > '2025-06-30' OR fecha_envio > '2025-06-30' OR fecha_entrega > '2025-06-30'
    ) AS after_load_date
FROM @silver_purchases_full
GROUP BY ALL
