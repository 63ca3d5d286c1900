WITH groups AS (
    SELECT
        departamento,
        tipo_compra,
        count(*) AS purchase_count,
        list_sort(list((fecha_entrega - fecha_orden)::INTEGER)) AS waits
    FROM @silver_purchases_full
    WHERE fecha_entrega >= fecha_orden
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waits),
    waits[(purchase_count * 50 + 99) // 100] AS p50_days,
    waits[(purchase_count * 90 + 99) // 100] AS p90_days,
    waits[(purchase_count * 99 + 99) // 100] AS p99_days,
    waits[-1] AS max_days
FROM groups
