-- The earlier lines after merging the current ones, without product ids.
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM @named_lines)
    QUALIFY detalle_id IS NULL OR count(*) OVER (PARTITION BY detalle_id) = 1
), target AS @named_lines(detalles_raw=detalles_prev)
SELECT * FROM target ANTI JOIN source USING (detalle_id)
UNION ALL
SELECT source.* FROM source LEFT JOIN target USING (detalle_id)
