-- Grows each frequent set, basket by basket, by one later subcategory at a time.
WITH RECURSIVE entries AS (
    SELECT DISTINCT factura, subcategoria
    FROM @named_fact JOIN @product_catalog USING (producto)
    WHERE subcategoria <> ''
), total AS (
    SELECT count(DISTINCT factura) AS baskets FROM entries
), contained AS (
    SELECT DISTINCT factura, []::VARCHAR[] AS items FROM entries
    UNION ALL
    SELECT factura, items FROM (
        SELECT
            factura,
            list_append(items, subcategoria) AS items,
            count(*) OVER (PARTITION BY contained.items, subcategoria) AS holders
        FROM contained JOIN entries USING (factura)
        WHERE subcategoria > coalesce(contained.items[-1], '')
    )
    WHERE holders >= 5 AND holders * 1000 >= (SELECT baskets FROM total)
)
SELECT
    array_to_string(items, '|') AS itemset,
    length(items)::INTEGER AS item_count,
    count(*) AS basket_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM contained
WHERE length(items) > 0
GROUP BY items
