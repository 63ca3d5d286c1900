WITH active AS (
    SELECT DISTINCT cliente_id, periodo, min(periodo) OVER (PARTITION BY cliente_id) AS first_month
    FROM @typed_purchases
    WHERE cliente_id IS NOT NULL AND fecha_orden <= DATE '2025-06-30'
), month_before AS (
    SELECT cliente_id, (periodo + INTERVAL 1 MONTH)::DATE AS periodo, true AS was_active FROM active
)
SELECT
    periodo,
    count(first_month) AS active_customers,
    count(*) FILTER (first_month = periodo) AS new_customers,
    count(first_month) FILTER (was_active) AS retained_customers,
    count(*) FILTER (first_month < periodo AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (first_month IS NULL) AS lapsed_customers
FROM active FULL JOIN month_before USING (cliente_id, periodo)
WHERE periodo <= DATE '2025-06-30'
GROUP BY periodo
