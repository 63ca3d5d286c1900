-- Every raw line typed, also those without a product, with its raw text kept in the struct "raw".
WITH trimmed AS (
    SELECT
        raw,
        trim(detalle_id, ' ') AS id,
        trim(oferta_id, ' ') AS promotion,
        trim(unidades, ' ') AS units,
        trim(precio_unitario, ' ') AS price
    FROM detalles_raw AS raw
)
SELECT
    if(id SIMILAR TO '[+-]?[0-9]+', try_cast(id AS BIGINT), NULL) AS detalle_id,
    upper(trim(raw.factura, ' ')) AS factura,
    if(promotion SIMILAR TO '[+-]?[0-9]+', try_cast(promotion AS INTEGER), NULL) AS oferta_id,
    trim(raw.producto, ' ') AS producto,
    if(units SIMILAR TO '[+-]?[0-9]+', try_cast(units AS INTEGER), NULL) AS unidades,
    if(price SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
           AND isfinite(try_cast(price AS DOUBLE)),
       try_cast(price AS DOUBLE), NULL) AS precio_unitario,
    unidades * precio_unitario AS subtotal,
    upper(trim(raw.categoria, ' ')) AS categoria,
    upper(trim(raw.subcategoria, ' ')) AS subcategoria,
    split_part(raw.nombre_archivo, '.', 1) AS tienda,
    raw
FROM trimmed
