-- The product dimension without its ids.
SELECT producto, categoria, subcategoria
FROM @typed_lines
WHERE producto IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY producto ORDER BY detalle_id NULLS LAST, categoria NULLS LAST, subcategoria NULLS LAST
)
