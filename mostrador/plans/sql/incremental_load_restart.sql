SELECT
    'silver_compras' AS table_name,
    count(*) AS row_count,
    count(DISTINCT factura) AS key_count,
    NULL::DOUBLE AS total_sales
FROM @silver_purchases_incremental
UNION ALL
SELECT 'silver_clientes', count(*), count(DISTINCT cliente_id), NULL FROM @silver_customers_upsert
UNION ALL
SELECT 'silver_productos', count(DISTINCT name), count(DISTINCT name), NULL
FROM (SELECT trim(producto, ' ') AS name FROM (FROM detalles_prev UNION ALL FROM detalles_raw))
UNION ALL
SELECT 'silver_detalles', count(*), count(DISTINCT detalle_id), round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE
FROM @merged_lines
UNION ALL
SELECT 'gold_fact_compras', count(*), count(DISTINCT detalle_id), round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE
FROM @merged_fact
