WITH list_prices AS (
    SELECT producto, periodo, precio_unitario AS list_price
    FROM @named_lines
    JOIN (SELECT factura, min(periodo) AS periodo FROM @silver_purchases_full GROUP BY factura) USING (factura)
    WHERE precio_unitario > 0 AND oferta_id IS NULL AND periodo IS NOT NULL
    GROUP BY producto, periodo, precio_unitario
    QUALIFY 1 = row_number() OVER (PARTITION BY producto, periodo ORDER BY count(*) DESC, precio_unitario DESC)
)
SELECT
    producto,
    periodo,
    lag(periodo) OVER months AS previous_periodo,
    lag(list_price) OVER months AS previous_price,
    list_price,
    list_price / lag(list_price) OVER months AS price_ratio
FROM list_prices
WINDOW months AS (PARTITION BY producto ORDER BY periodo)
QUALIFY previous_price <> list_price
