WITH inactive AS (
    SELECT cliente_id, true AS erased FROM @silver_purchases_full
    WHERE cliente_id IS NOT NULL
    GROUP BY cliente_id HAVING max(fecha_orden) < '2023-07-01'
), stored AS (
    SELECT unnest(['bronze_compras', 'silver_compras']) AS name, cliente_id FROM @silver_purchases_full
    UNION ALL SELECT 'silver_clientes', cliente_id FROM @silver_customers_full
    UNION ALL SELECT 'gold_fact_compras', cliente_id FROM @named_fact
)
SELECT
    table_name,
    count(erased) AS erased_rows,
    count(name) - if(table_name = 'silver_clientes', count(erased), 0) AS row_count,
    count(DISTINCT cliente_id) FILTER (erased IS NULL) AS customer_count
FROM unnest(['bronze_compras', 'silver_compras', 'silver_clientes', 'gold_fact_compras']) AS listed(table_name)
LEFT JOIN stored ON name = table_name
LEFT JOIN inactive USING (cliente_id)
GROUP BY table_name
