WITH lines AS (
    SELECT
        *,
        avg(precio_unitario) FILTER (oferta_id IS NULL) OVER (PARTITION BY producto) AS usual_price,
        avg(unidades) FILTER (oferta_id IS NULL) OVER (PARTITION BY producto) AS usual_units
    FROM @named_lines
    WHERE unidades > 0 AND precio_unitario > 0
)
SELECT
    oferta_id,
    count(*) AS line_count,
    count(DISTINCT producto) AS product_count,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales,
    sum(precio_unitario) FILTER (usual_price IS NOT NULL) / sum(usual_price) AS price_ratio,
    sum(unidades) FILTER (usual_units IS NOT NULL) / sum(usual_units) AS units_ratio
FROM lines
WHERE oferta_id IS NOT NULL
GROUP BY oferta_id
