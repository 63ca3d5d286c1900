SELECT
    tipo_cliente,
    tipo_documento,
    categoria,
    count(DISTINCT cliente_id) AS customer_count,
    count(DISTINCT factura) AS total_invoices,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
FROM @star_wide_export
GROUP BY ALL
