SELECT
    categoria,
    periodo,
    coalesce(sum(unidades) FILTER (unidades > 0), 0)::BIGINT AS units_sold,
    coalesce(-sum(unidades) FILTER (unidades < 0), 0)::BIGINT AS units_returned,
    coalesce(round(-sum(subtotal::DECIMAL(38, 8)) FILTER (unidades < 0), 2), 0)::DOUBLE AS refunds,
    units_returned / nullif(units_sold, 0) AS return_rate
FROM @named_lines
JOIN (SELECT factura, min(periodo) AS periodo FROM @silver_purchases_full GROUP BY factura) USING (factura)
JOIN @product_catalog USING (producto)
WHERE unidades <> 0 AND periodo IS NOT NULL
GROUP BY categoria, periodo
