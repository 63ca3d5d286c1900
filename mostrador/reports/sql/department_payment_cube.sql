SELECT
    grouping(departamento, metodo_pago, tipo_compra)::INTEGER AS rolled_up,
    departamento,
    metodo_pago,
    tipo_compra,
    count(DISTINCT factura) AS total_invoices,
    count(DISTINCT cliente_id) AS customer_count,
    round(sum(subtotal::DECIMAL(38, 8)), 2)::DOUBLE AS total_sales
FROM @named_fact
GROUP BY CUBE (departamento, metodo_pago, tipo_compra)
HAVING count(*) > 0
