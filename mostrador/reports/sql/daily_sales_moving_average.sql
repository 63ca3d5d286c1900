WITH sold AS (
    SELECT departamento, fecha_orden, round(sum(subtotal::DECIMAL(38, 8)), 2) AS sales
    FROM @named_fact
    WHERE fecha_orden IS NOT NULL AND subtotal IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT departamento, unnest(generate_series(min(fecha_orden), max(fecha_orden), INTERVAL 1 DAY))::DATE AS order_day
    FROM sold
    GROUP BY departamento
)
SELECT
    days.departamento,
    order_day,
    coalesce(sales, 0)::DOUBLE AS day_sales,
    (sum(coalesce(sales, 0)) OVER (series ROWS 6 PRECEDING))::DOUBLE / 7 AS average_7,
    (sum(coalesce(sales, 0)) OVER (series ROWS 27 PRECEDING))::DOUBLE / 28 AS average_28
FROM days
LEFT JOIN sold ON sold.departamento IS NOT DISTINCT FROM days.departamento AND fecha_orden = order_day
WINDOW series AS (PARTITION BY days.departamento ORDER BY order_day)
