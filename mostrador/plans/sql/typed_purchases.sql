-- Every raw purchase typed, with its raw text kept in the struct "raw".
WITH trimmed AS (
    SELECT
        raw,
        trim(venta_id, ' ') AS sale,
        trim(estado, ' ') AS status,
        trim(split_part(cliente_code, '-', 1), ' ') AS customer,
        trim(fecha_orden, ' ') AS ordered,
        trim(fecha_entrega, ' ') AS delivered,
        trim(fecha_envio, ' ') AS shipped
    FROM compras_raw AS raw
), typed AS (
    SELECT
        raw,
        if(sale SIMILAR TO '[+-]?[0-9]+', try_cast(sale AS BIGINT), NULL) AS venta_id,
        if(status SIMILAR TO '[+-]?[0-9]+', try_cast(status AS INTEGER), NULL) AS estado,
        if(customer SIMILAR TO '[+-]?[0-9]+', try_cast(customer AS BIGINT), NULL) AS cliente_id,
        if(ordered SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND ordered NOT LIKE '0000%',
           try_strptime(ordered, '%Y-%m-%d')::DATE, NULL) AS fecha_orden,
        if(delivered SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}' AND delivered NOT LIKE '%0000',
           try_strptime(delivered, '%d/%m/%Y')::DATE, NULL) AS fecha_entrega,
        if(shipped SIMILAR TO '[0-9]{2}-[0-9]{2}-[0-9]{2}',
           try_strptime(shipped[1:6] || '20' || shipped[7:8], '%d-%m-%Y')::DATE, NULL) AS fecha_envio
    FROM trimmed
)
SELECT
    venta_id,
    upper(trim(raw.factura, ' ')) AS factura,
    raw.tipo_compra AS tipo_compra,
    fecha_orden,
    fecha_entrega,
    fecha_envio,
    estado,
    cliente_id,
    coalesce(nullif(trim(raw.vendedor, ' '), ''), 'No Identificado') AS vendedor,
    trim(raw.departamento, ' ') AS departamento,
    trim(raw.metodo_pago, ' ') AS metodo_pago,
    if(estado = 5, fecha_envio - fecha_orden, NULL)::INTEGER AS dias_envio,
    CASE
        WHEN dias_envio <= 3 THEN '[0 - 3 días]'
        WHEN dias_envio <= 7 THEN '[4 - 7 días]'
        WHEN dias_envio > 7 THEN '[más de 8 días]'
    END AS grupo_dias_envio,
    date_trunc('month', fecha_orden)::DATE AS periodo,
    raw
FROM typed
