SELECT
    periodo,
    count(DISTINCT factura) AS total_invoices,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
FROM @named_fact
GROUP BY periodo
ORDER BY periodo NULLS FIRST
