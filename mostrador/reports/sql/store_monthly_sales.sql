SELECT
    tienda,
    periodo,
    count(DISTINCT factura) AS total_invoices,
    sum(unidades)::BIGINT AS total_units,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
FROM @silver_purchases_full JOIN @typed_lines USING (factura)
WHERE producto IS NOT NULL
GROUP BY ALL
