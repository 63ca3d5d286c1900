WITH customers AS (
    SELECT
        cliente_id,
        (DATE '2025-06-30' - max(fecha_orden))::INTEGER AS recency_days,
        count(DISTINCT factura) AS frequency,
        coalesce(round(sum(subtotal::DECIMAL(38, 8)), 2), 0)::DOUBLE AS monetary
    FROM @named_fact
    WHERE cliente_id IS NOT NULL AND fecha_orden <= '2025-06-30'
    GROUP BY cliente_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
