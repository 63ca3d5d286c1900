WITH waiting AS (
    SELECT * FROM @silver_purchases_full WHERE fecha_orden IS NOT NULL AND estado IS DISTINCT FROM 4
), events AS (
    SELECT departamento, fecha_orden AS backlog_day, 1 AS change FROM waiting
    UNION ALL
    SELECT departamento, greatest(fecha_envio, fecha_orden), -1 FROM waiting WHERE fecha_envio IS NOT NULL
)
SELECT
    departamento,
    backlog_day,
    count(*) FILTER (change = 1) AS entered_count,
    count(*) FILTER (change = -1) AS left_count,
    (sum(sum(change)) OVER (PARTITION BY departamento ORDER BY backlog_day))::BIGINT AS backlog
FROM events
GROUP BY departamento, backlog_day
