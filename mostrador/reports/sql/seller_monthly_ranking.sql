WITH totals AS (
    SELECT
        periodo,
        departamento,
        vendedor,
        count(DISTINCT factura) AS total_invoices,
        round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
    FROM @named_fact
    WHERE periodo IS NOT NULL AND subtotal IS NOT NULL AND vendedor <> 'No Identificado'
    GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY periodo, departamento ORDER BY total_sales DESC))::INTEGER AS sales_rank
    FROM totals
)
SELECT ranked.*, earlier.sales_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.vendedor = ranked.vendedor
    AND earlier.departamento IS NOT DISTINCT FROM ranked.departamento
    AND earlier.periodo = ranked.periodo - INTERVAL 1 MONTH
