SELECT
    periodo,
    departamento,
    grupo_dias_envio,
    count(*) AS purchase_count,
    count(*) / sum(count(*)) OVER (PARTITION BY periodo, departamento) AS band_share,
    avg(dias_envio) AS average_days
FROM @silver_purchases_full
WHERE dias_envio IS NOT NULL
GROUP BY periodo, departamento, grupo_dias_envio
