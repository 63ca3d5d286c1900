WITH old_rows AS (
    SELECT DISTINCT * FROM @silver_purchases_full(compras_raw=compras_prev) WHERE venta_id IS NOT NULL
), new_rows AS (
    SELECT DISTINCT * FROM @silver_purchases_full WHERE venta_id IS NOT NULL
), unpaired AS (
    (FROM old_rows EXCEPT FROM new_rows) UNION ALL (FROM new_rows EXCEPT FROM old_rows)
), differing AS (
    SELECT venta_id, string_agg(name, ',' ORDER BY name) AS names
    FROM (
        SELECT venta_id, name
        FROM (SELECT venta_id, COLUMNS(* EXCLUDE (venta_id))::VARCHAR FROM unpaired)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (venta_id))))
        GROUP BY ALL
        HAVING count(DISTINCT [value]) > 1
    )
    GROUP BY venta_id
), sales AS (
    SELECT
        venta_id,
        CASE
            WHEN count(*) FILTER (is_old) = 0 THEN 'added'
            WHEN count(*) FILTER (NOT is_old) = 0 THEN 'removed'
            WHEN count(*) > 2 THEN 'ambiguous'
            ELSE 'changed'
        END AS change_kind,
        min(periodo) FILTER (is_old) AS old_periodo,
        min(periodo) FILTER (NOT is_old) AS new_periodo,
        bool_or(periodo IS NULL OR periodo NOT BETWEEN '2025-04-01' AND '2025-06-01') AS outside_window
    FROM (SELECT *, true AS is_old FROM old_rows UNION ALL SELECT *, false FROM new_rows)
    SEMI JOIN unpaired USING (venta_id)
    GROUP BY venta_id
)
SELECT
    venta_id,
    change_kind,
    if(change_kind = 'changed', names, NULL) AS changed_columns,
    old_periodo,
    new_periodo,
    outside_window
FROM sales LEFT JOIN differing USING (venta_id)
