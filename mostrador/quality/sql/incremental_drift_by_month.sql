WITH loaded AS @merged_fact, rebuilt AS @named_fact
SELECT
    periodo,
    count(*) FILTER (kind = 'loaded') AS incremental_rows,
    count(*) FILTER (kind = 'rebuilt') AS full_rows,
    count(*) FILTER (kind = 'stale') AS stale_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    coalesce(round(sum(subtotal::DECIMAL(38, 8)) FILTER (kind = 'loaded'), 2), 0)::DOUBLE AS incremental_sales,
    coalesce(round(sum(subtotal::DECIMAL(38, 8)) FILTER (kind = 'rebuilt'), 2), 0)::DOUBLE AS full_sales
FROM (
    SELECT 'loaded' AS kind, * FROM loaded
    UNION ALL SELECT 'rebuilt', * FROM rebuilt
    UNION ALL SELECT 'stale', * FROM (FROM loaded EXCEPT ALL FROM rebuilt)
    UNION ALL SELECT 'missing', * FROM (FROM rebuilt EXCEPT ALL FROM loaded)
)
GROUP BY periodo
