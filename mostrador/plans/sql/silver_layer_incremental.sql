SELECT 'silver_compras' AS table_name, count(*) AS row_count FROM @silver_purchases_incremental
UNION ALL SELECT 'silver_clientes', count(*) FROM @silver_customers_upsert
UNION ALL SELECT 'silver_productos', count(DISTINCT trim(producto, ' '))
    FROM (SELECT producto FROM detalles_prev UNION ALL SELECT producto FROM detalles_raw)
UNION ALL SELECT 'silver_detalles', count(*) FROM @merged_lines
