WITH stored AS (
    SELECT [1, 2] AS runs, 'silver_compras' AS table_name, NULL::DOUBLE AS subtotal FROM compras_prev
    UNION ALL SELECT [1, 2], 'silver_clientes', NULL FROM @silver_customers_full(compras_raw=compras_prev)
    UNION ALL SELECT [1, 2], 'silver_productos', NULL FROM @product_catalog(detalles_raw=detalles_prev)
    UNION ALL SELECT [1, 2], 'silver_detalles', subtotal FROM @named_lines(detalles_raw=detalles_prev)
    UNION ALL SELECT [3, 4, 5], 'silver_compras', NULL FROM @silver_purchases_incremental
    UNION ALL SELECT [3, 4, 5], 'silver_clientes', NULL FROM @silver_customers_upsert
    UNION ALL SELECT [3, 4, 5], 'silver_productos', NULL
        FROM (SELECT trim(producto, ' ') AS name FROM detalles_prev UNION SELECT trim(producto, ' ') FROM detalles_raw)
        WHERE name IS NOT NULL
    UNION ALL SELECT [3, 4, 5], 'silver_detalles', subtotal FROM @merged_lines
    UNION ALL SELECT [2, 3], 'gold_fact_compras', subtotal
        FROM @named_fact(compras_raw=compras_prev, detalles_raw=detalles_prev)
    UNION ALL SELECT [4], 'gold_fact_compras', subtotal FROM @merged_fact
    UNION ALL SELECT [5], 'gold_fact_compras', subtotal
        FROM @silver_purchases_incremental JOIN @merged_lines USING (factura)
), totals AS (
    SELECT unnest(runs) AS run_number, table_name, count(*) AS row_count,
           round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
    FROM stored
    GROUP BY runs, table_name
), listed AS (
    SELECT run_number,
           unnest(['silver_compras', 'silver_clientes', 'silver_productos', 'silver_detalles', 'gold_fact_compras'])
               AS table_name
    FROM unnest([1, 2, 3, 4, 5]) AS numbers(run_number)
)
SELECT run_number, table_name, coalesce(row_count, 0) AS row_count, total_sales
FROM listed LEFT JOIN totals USING (run_number, table_name)
