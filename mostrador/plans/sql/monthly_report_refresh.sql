WITH changes AS @fact_changes,
touched AS (
    SELECT periodo FROM changes
    UNION
    SELECT periodo FROM @named_fact(compras_raw=compras_prev, detalles_raw=detalles_prev)
    SEMI JOIN changes USING (detalle_id)
)
SELECT
    periodo,
    count(DISTINCT factura) AS total_invoices,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales,
    bool_or(EXISTS (FROM touched WHERE touched.periodo IS NOT DISTINCT FROM fact.periodo)) AS refreshed
FROM @merged_fact AS fact
GROUP BY periodo
