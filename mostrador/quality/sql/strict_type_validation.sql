WITH fields AS (
    SELECT 'compras_raw' AS table_name, raw.venta_id AS record_id, raw.factura AS factura, unnest([
        {field_name: 'venta_id', raw_value: raw.venta_id, lost: venta_id IS NULL},
        {field_name: 'estado', raw_value: raw.estado, lost: estado IS NULL},
        {field_name: 'cliente_code', raw_value: raw.cliente_code, lost: cliente_id IS NULL},
        {field_name: 'fecha_orden', raw_value: raw.fecha_orden, lost: fecha_orden IS NULL},
        {field_name: 'fecha_entrega', raw_value: raw.fecha_entrega, lost: fecha_entrega IS NULL},
        {field_name: 'fecha_envio', raw_value: raw.fecha_envio,
         lost: fecha_envio IS NULL AND trim(raw.fecha_envio, ' ') NOT IN ('NaN', '"NaN"')}
    ], recursive := true)
    FROM @typed_purchases
    UNION ALL
    SELECT 'detalles_raw', raw.detalle_id, raw.factura, unnest([
        {field_name: 'detalle_id', raw_value: raw.detalle_id, lost: detalle_id IS NULL},
        {field_name: 'unidades', raw_value: raw.unidades, lost: unidades IS NULL},
        {field_name: 'precio_unitario', raw_value: raw.precio_unitario, lost: precio_unitario IS NULL},
        {field_name: 'oferta_id', raw_value: raw.oferta_id, lost: oferta_id IS NULL}
    ], recursive := true)
    FROM @typed_lines
)
SELECT * EXCLUDE (lost) FROM fields WHERE lost AND trim(raw_value, ' ') <> ''
