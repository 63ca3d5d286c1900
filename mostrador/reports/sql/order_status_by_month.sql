SELECT
    periodo,
    tipo_compra,
    count(*) FILTER (estado = 1) AS status_1,
    count(*) FILTER (estado = 2) AS status_2,
    count(*) FILTER (estado = 3) AS status_3,
    count(*) FILTER (estado = 4) AS status_4,
    count(*) FILTER (estado = 5) AS status_5,
    count(*) FILTER (estado IS NULL OR estado NOT BETWEEN 1 AND 5) AS status_other,
    count(*) AS purchase_count,
    status_5 / purchase_count AS shipped_share
FROM @silver_purchases_full
GROUP BY periodo, tipo_compra
