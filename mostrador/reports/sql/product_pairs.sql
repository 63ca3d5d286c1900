WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY producto) AS baskets
    FROM (SELECT DISTINCT factura, producto FROM @named_fact)
)
SELECT
    a.producto AS product_a,
    b.producto AS product_b,
    count(*) AS pair_baskets,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence,
    count(*) * (SELECT count(DISTINCT factura) FROM entries) / (a.baskets * b.baskets) AS lift
FROM entries AS a JOIN entries AS b ON a.factura = b.factura AND a.producto < b.producto
GROUP BY a.producto, b.producto, a.baskets, b.baskets
HAVING count(*) >= 3
