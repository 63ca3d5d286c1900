WITH totals AS (
    SELECT
        periodo,
        tipo_compra,
        count(DISTINCT factura) AS total_invoices,
        count(DISTINCT cliente_id) AS customer_count,
        round(sum(subtotal::DECIMAL(38, 8)), 2) AS sales
    FROM @named_fact
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sales),
    sales::DOUBLE AS total_sales,
    sales::DOUBLE / total_invoices AS average_ticket,
    sales::DOUBLE / nullif(sum(sales) OVER (PARTITION BY periodo), 0)::DOUBLE AS month_share
FROM totals
