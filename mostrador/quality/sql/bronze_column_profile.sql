WITH cells AS (
    SELECT 'compras_raw' AS table_name, column_name, value
    FROM (SELECT * EXCLUDE (fecha_carga) FROM compras_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'detalles_raw', column_name, value
    FROM (SELECT * EXCLUDE (fecha_carga) FROM detalles_raw)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value SIMILAR TO ' *') AS blank_count,
    count(*) FILTER (value NOT SIMILAR TO ' *' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count,
    max(length(value))::INTEGER AS max_length
FROM cells
GROUP BY ALL
