WITH visits AS (
    SELECT cliente_id, periodo, min(periodo) OVER (PARTITION BY cliente_id) AS cohort_month
    FROM @silver_purchases_full
    WHERE cliente_id IS NOT NULL AND periodo IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT cliente_id) AS customers FROM visits GROUP BY cohort_month
)
SELECT
    cohort_month,
    datediff('month', cohort_month, periodo)::INTEGER AS months_since,
    count(DISTINCT cliente_id) AS active_customers,
    any_value(customers) AS cohort_size,
    active_customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since
