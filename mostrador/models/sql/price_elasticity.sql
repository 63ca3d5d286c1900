WITH lines AS (
    SELECT
        categoria,
        producto,
        ln(precio_unitario) - avg(ln(precio_unitario)) OVER product AS price_gap,
        ln(unidades) - avg(ln(unidades)) OVER product AS units_gap,
        min(precio_unitario) OVER product < max(precio_unitario) OVER product AS varies
    FROM @named_lines JOIN @product_catalog USING (producto)
    WHERE unidades > 0 AND precio_unitario > 0
    WINDOW product AS (PARTITION BY producto)
)
SELECT
    categoria,
    count(*) AS line_count,
    count(DISTINCT producto) AS product_count,
    if(bool_or(varies), round(sum(price_gap * units_gap) / sum(price_gap * price_gap), 6), NULL) AS elasticity
FROM lines
GROUP BY categoria
