SELECT
    tienda,
    CASE
        WHEN producto IS NULL THEN 'no_product'
        WHEN factura IS NULL THEN 'no_invoice'
        WHEN purchases IS NULL THEN 'no_purchase'
        WHEN purchases > 1 THEN 'multiplied'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS line_count,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS amount,
    coalesce(sum(purchases) FILTER (producto IS NOT NULL), 0)::BIGINT AS fact_rows
FROM @typed_lines
LEFT JOIN (SELECT factura, count(*) AS purchases FROM @silver_purchases_full GROUP BY factura) USING (factura)
GROUP BY ALL
