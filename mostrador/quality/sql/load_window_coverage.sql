WITH old_rows AS @silver_purchases_full(compras_raw=compras_prev),
new_rows AS @silver_purchases_full,
months AS (
    SELECT
        if(periodo <= '2025-06-01', date_diff('month', periodo, DATE '2025-07-01'), NULL)::INT AS window_months,
        count(*) FILTER (is_new) AS rows_in,
        count(*) FILTER (NOT is_new) AS rows_out
    FROM (
        SELECT periodo, true AS is_new FROM (FROM new_rows EXCEPT ALL FROM old_rows)
        UNION ALL
        SELECT periodo, false FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    )
    GROUP BY ALL
)
SELECT
    *,
    (SELECT sum(rows_in + rows_out) FROM months WHERE window_months <= this.window_months)
        / (SELECT sum(rows_in + rows_out) FROM months) AS covered_share
FROM months AS this
