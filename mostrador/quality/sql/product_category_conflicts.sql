WITH pairs AS (
    SELECT producto, categoria, subcategoria, count(*) AS lines
    FROM @typed_lines
    WHERE producto IS NOT NULL AND categoria <> '' AND subcategoria <> ''
    GROUP BY ALL
), usual AS (
    SELECT
        producto,
        count(*) OVER product AS pair_count,
        (sum(lines) OVER product)::BIGINT AS line_count,
        categoria AS usual_categoria,
        subcategoria AS usual_subcategoria,
        lines AS usual_lines
    FROM pairs
    WINDOW product AS (PARTITION BY producto)
    QUALIFY pair_count > 1
        AND 1 = row_number() OVER (PARTITION BY producto ORDER BY lines DESC, categoria, subcategoria)
)
SELECT
    usual.*,
    coalesce(categoria = usual_categoria AND subcategoria = usual_subcategoria, false) AS dimension_agrees
FROM usual JOIN @product_catalog USING (producto)
