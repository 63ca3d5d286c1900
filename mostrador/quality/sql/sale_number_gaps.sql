WITH sales AS (
    SELECT
        coalesce(venta_id, try_cast(regexp_extract(raw.venta_id, '^[^0-9]*([0-9]+)[^0-9]*$', 1) AS BIGINT)) AS number,
        min(fecha_orden) AS ordered,
        count(venta_id) AS readable
    FROM @typed_purchases
    GROUP BY number HAVING number IS NOT NULL
), neighbours AS (
    SELECT *, lead(number) OVER in_order AS next_number, lead(ordered) OVER in_order AS next_ordered
    FROM sales
    WINDOW in_order AS (ORDER BY number)
)
SELECT
    number + 1 AS first_missing,
    next_number - 1 AS last_missing,
    next_number - number - 1 AS missing_count,
    ordered AS ordered_before,
    next_ordered AS ordered_after,
    'absent' AS cause
FROM neighbours
WHERE next_number - number > 1
UNION ALL
SELECT number, number, 1, ordered, ordered, 'unreadable' FROM sales WHERE readable = 0
