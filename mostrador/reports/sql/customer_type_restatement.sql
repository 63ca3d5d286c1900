SELECT
    year(p.fecha_orden)::INTEGER AS order_year,
    upper(trim(p.raw.tipo_cliente, ' ')) AS type_at_purchase,
    c.tipo_cliente AS current_type,
    count(DISTINCT cliente_id) AS customer_count,
    round(sum(l.subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales,
    type_at_purchase IS DISTINCT FROM current_type AS is_restated
FROM @typed_purchases AS p
JOIN @named_lines AS l USING (factura)
JOIN @silver_customers_full AS c USING (cliente_id)
GROUP BY order_year, type_at_purchase, current_type
