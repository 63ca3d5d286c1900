WITH listed AS (
    SELECT make_date(2025, month::INTEGER, 1) AS periodo FROM range(1, 13) AS months (month)
), stored_before AS @silver_purchases_full(compras_raw=compras_prev),
stored_after AS (
    SELECT * FROM stored_before ANTI JOIN listed USING (periodo)
    UNION ALL
    SELECT * FROM @silver_purchases_full SEMI JOIN listed USING (periodo)
)
SELECT
    periodo,
    bool_or(side = 'listed') AS is_listed,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    count(*) FILTER (side = 'after' AND estado = 5) AS shipped_after
FROM (
    SELECT 'listed' AS side, periodo, NULL AS estado FROM listed
    UNION ALL SELECT 'before', periodo, estado FROM stored_before
    UNION ALL SELECT 'after', periodo, estado FROM stored_after
)
GROUP BY periodo
