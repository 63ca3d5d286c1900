WITH monthly AS (
    SELECT producto, periodo, sum(unidades) AS units, round(sum(subtotal::DECIMAL(38, 8)), 2) AS sales
    FROM @named_fact
    WHERE periodo IS NOT NULL AND unidades > 0 AND subtotal > 0
    GROUP BY ALL
), year_before AS (
    SELECT producto, (periodo + INTERVAL 1 YEAR)::DATE AS periodo, units AS old_units, sales AS old_sales
    FROM monthly
), effects AS (
    SELECT
        categoria,
        periodo,
        coalesce(sum(old_sales), 0) AS prior,
        coalesce(sum(sales), 0) AS total,
        coalesce(sum(sales) FILTER (old_sales IS NULL), 0) AS gained,
        coalesce(-sum(old_sales) FILTER (sales IS NULL), 0) AS dropped,
        coalesce(round(sum(((units - old_units) * old_sales::DOUBLE / old_units)::DECIMAL(38, 8)), 2), 0) AS volume
    FROM monthly FULL JOIN year_before USING (producto, periodo) JOIN @product_catalog USING (producto)
    GROUP BY categoria, periodo
)
SELECT
    categoria,
    periodo,
    prior::DOUBLE AS prior_sales,
    total::DOUBLE AS total_sales,
    gained::DOUBLE AS gained_effect,
    dropped::DOUBLE AS dropped_effect,
    volume::DOUBLE AS volume_effect,
    (total - prior - gained - dropped - volume)::DOUBLE AS price_effect
FROM effects
WHERE periodo BETWEEN (SELECT min(periodo) FROM year_before) AND (SELECT max(periodo) FROM monthly)
