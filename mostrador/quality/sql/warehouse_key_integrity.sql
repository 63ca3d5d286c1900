-- Product names stand in for their ids, which differ exactly when the names do.
WITH purchases AS @silver_purchases_incremental,
customers AS @silver_customers_upsert,
lines AS @merged_lines,
fact AS @merged_fact,
products AS (
    SELECT producto FROM @product_catalog UNION SELECT producto FROM @product_catalog(detalles_raw=detalles_prev)
), rules(table_name, key_name, is_unique, parent) AS (
    VALUES
        ('silver_clientes', 'cliente_id', true, NULL),
        ('silver_productos', 'producto_id', true, NULL),
        ('silver_productos', 'producto', true, NULL),
        ('silver_compras', 'factura', true, NULL),
        ('silver_compras', 'cliente_id', false, 'silver_clientes'),
        ('silver_detalles', 'detalle_id', true, NULL),
        ('silver_detalles', 'factura', false, 'silver_compras'),
        ('silver_detalles', 'producto_id', false, 'silver_productos'),
        ('gold_fact_compras', 'detalle_id', true, 'silver_detalles'),
        ('gold_fact_compras', 'factura', false, 'silver_compras'),
        ('gold_fact_compras', 'cliente_id', false, 'silver_clientes'),
        ('gold_fact_compras', 'producto_id', false, 'silver_productos')
), cells(table_name, key_name, value) AS (
    SELECT 'silver_clientes', 'cliente_id', cliente_id::VARCHAR FROM customers
    UNION ALL
    SELECT 'silver_productos', unnest(['producto_id', 'producto']), producto FROM products
    UNION ALL
    SELECT 'silver_compras', unnest(['factura', 'cliente_id']), unnest([factura, cliente_id::VARCHAR]) FROM purchases
    UNION ALL
    SELECT
        'silver_detalles',
        unnest(['detalle_id', 'factura', 'producto_id']),
        unnest([detalle_id::VARCHAR, factura, producto])
    FROM lines
    UNION ALL
    SELECT
        'gold_fact_compras',
        unnest(['detalle_id', 'factura', 'cliente_id', 'producto_id']),
        unnest([detalle_id::VARCHAR, factura, cliente_id::VARCHAR, producto])
    FROM fact
), counted AS (
    SELECT table_name, key_name, value, count(*) AS copies FROM cells GROUP BY ALL
)
SELECT
    rules.table_name,
    rules.key_name,
    coalesce(sum(own.copies), 0)::BIGINT AS row_count,
    coalesce(sum(own.copies) FILTER (own.value IS NULL), 0)::BIGINT AS null_rows,
    if(is_unique, coalesce(sum(own.copies) FILTER (own.value IS NOT NULL AND own.copies > 1), 0), NULL)::BIGINT
        AS repeated_rows,
    if(parent IS NULL, NULL, coalesce(sum(own.copies) FILTER (own.value IS NOT NULL AND known.value IS NULL), 0))::BIGINT
        AS orphan_rows
FROM rules
LEFT JOIN counted AS own ON own.table_name = rules.table_name AND own.key_name = rules.key_name
LEFT JOIN counted AS known ON known.table_name = parent AND known.key_name = own.key_name AND known.value = own.value
GROUP BY rules.table_name, rules.key_name, is_unique, parent
