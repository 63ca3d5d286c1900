-- Product names stand in for their ids, which differ exactly when the names do.
WITH lines AS (
    SELECT *, producto AS producto_id, count(*) OVER (PARTITION BY detalle_id) AS variant_count
    FROM (SELECT DISTINCT * FROM @named_lines WHERE detalle_id IS NOT NULL)
    QUALIFY variant_count > 1
), facts AS (
    SELECT *, count(*) OVER (PARTITION BY detalle_id) AS variant_count
    FROM (
        SELECT DISTINCT p.* EXCLUDE (dias_envio), detalle_id, producto AS producto_id, unidades, subtotal
        FROM @silver_purchases_incremental AS p JOIN @merged_lines USING (factura)
        WHERE periodo BETWEEN '2025-04-01' AND '2025-06-01' AND detalle_id IS NOT NULL
    )
    QUALIFY variant_count > 1
), as_text AS (
    SELECT table_name, detalle_id, variant_count, COLUMNS(* EXCLUDE (table_name, detalle_id, variant_count))::VARCHAR
    FROM (
        SELECT 'silver_detalles' AS table_name, * FROM lines
        UNION ALL BY NAME
        SELECT 'gold_fact_compras' AS table_name, * FROM facts
    )
)
SELECT table_name, detalle_id, variant_count, string_agg(name, ',' ORDER BY name) AS differing_columns
FROM (
    SELECT table_name, detalle_id, variant_count, name
    FROM as_text
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (table_name, detalle_id, variant_count))))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
GROUP BY ALL
