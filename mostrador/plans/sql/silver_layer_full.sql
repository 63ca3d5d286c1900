SELECT 'silver_compras' AS table_name, count(*) AS row_count FROM @silver_purchases_full
UNION ALL SELECT 'silver_clientes', count(*) FROM @silver_customers_full
UNION ALL SELECT 'silver_productos', count(*) FROM @product_catalog
UNION ALL SELECT 'silver_detalles', count(*) FROM @named_lines
