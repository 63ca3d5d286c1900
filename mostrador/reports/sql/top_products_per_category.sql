WITH totals AS (
    SELECT
        periodo,
        categoria,
        producto,
        sum(unidades)::BIGINT AS total_units,
        round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
    FROM @named_fact JOIN @product_catalog USING (producto)
    WHERE periodo IS NOT NULL AND subtotal IS NOT NULL
    GROUP BY ALL
)
SELECT
    periodo,
    categoria,
    (row_number() OVER (PARTITION BY periodo, categoria ORDER BY total_sales DESC, producto))::INTEGER AS sales_rank,
    producto,
    total_units,
    total_sales
FROM totals
QUALIFY sales_rank <= 10
