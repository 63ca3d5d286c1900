WITH totals AS (
    SELECT categoria, periodo, round(sum(subtotal::DECIMAL(38, 8)), 2) AS sales
    FROM @named_fact JOIN @product_catalog USING (producto)
    WHERE periodo IS NOT NULL AND subtotal IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.categoria,
    this.periodo,
    this.sales::DOUBLE AS total_sales,
    this.sales::DOUBLE / nullif(month_before.sales, 0)::DOUBLE AS month_ratio,
    this.sales::DOUBLE / nullif(year_before.sales, 0)::DOUBLE AS year_ratio,
    (sum(this.sales) OVER (PARTITION BY this.categoria, year(this.periodo) ORDER BY this.periodo))::DOUBLE
        AS year_to_date
FROM totals AS this
LEFT JOIN totals AS month_before
    ON month_before.categoria IS NOT DISTINCT FROM this.categoria
    AND month_before.periodo = this.periodo - INTERVAL 1 MONTH
LEFT JOIN totals AS year_before
    ON year_before.categoria IS NOT DISTINCT FROM this.categoria
    AND year_before.periodo = this.periodo - INTERVAL 12 MONTH
