WITH lines AS (SELECT * FROM @named_lines WHERE precio_unitario IS NOT NULL),
medians AS (
    SELECT producto, list_sort(list(precio_unitario))[(count(*) + 1) // 2] AS median_price
    FROM lines
    GROUP BY producto
    HAVING count(*) >= 5
)
SELECT
    detalle_id, factura, producto, precio_unitario, median_price,
    if(precio_unitario > median_price, 'high', 'low') AS direction
FROM lines JOIN medians USING (producto)
WHERE median_price > 0 AND precio_unitario NOT BETWEEN median_price / 4 AND median_price * 4
