-- The earlier fact after an incremental load, with product names for ids.
WITH source AS @fact_changes,
target AS @named_fact(compras_raw=compras_prev, detalles_raw=detalles_prev)
SELECT * FROM target ANTI JOIN source USING (detalle_id)
UNION ALL
SELECT source.* FROM source LEFT JOIN target USING (detalle_id)
