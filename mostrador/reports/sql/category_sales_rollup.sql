SELECT
    (3 - bit_count(grouping(order_year, categoria, subcategoria)))::INTEGER AS depth,
    order_year,
    categoria,
    subcategoria,
    count(DISTINCT factura) AS total_invoices,
    sum(unidades)::BIGINT AS total_units,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
FROM (SELECT *, year(fecha_orden)::INTEGER AS order_year FROM @named_fact JOIN @product_catalog USING (producto))
GROUP BY ROLLUP (order_year, categoria, subcategoria)
HAVING count(*) > 0
