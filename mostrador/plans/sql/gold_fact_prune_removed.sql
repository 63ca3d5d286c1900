WITH judged AS (
    SELECT
        periodo,
        subtotal,
        factura IN (SELECT factura FROM @silver_purchases_full WHERE factura IS NOT NULL)
            AND (detalle_id IS NULL
                 OR detalle_id IN (SELECT detalle_id FROM @named_lines WHERE detalle_id IS NOT NULL)) AS stays
    FROM @named_fact(compras_raw=compras_prev, detalles_raw=detalles_prev)
)
SELECT
    periodo,
    count(*) FILTER (NOT stays) AS rows_deleted,
    count(*) FILTER (stays) AS rows_left,
    round(sum(subtotal::DECIMAL(38, 8)) FILTER (stays), 2)::DOUBLE AS sales_left
FROM judged
GROUP BY periodo
