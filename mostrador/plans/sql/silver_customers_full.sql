WITH latest AS (
    SELECT cliente_id, raw, trim(split_part(raw.cliente_code, '-', -1), ' ') AS document
    FROM @typed_purchases
    WHERE cliente_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cliente_id
        ORDER BY
            fecha_orden DESC NULLS LAST, venta_id DESC NULLS LAST, raw.cliente_code DESC NULLS LAST,
            raw.nombres DESC NULLS LAST, raw.apellidos DESC NULLS LAST, raw.tipo_cliente DESC NULLS LAST
    )
)
SELECT
    cliente_id,
    CASE
        WHEN length(document) <= 8 THEN 'DNI'
        WHEN length(document) = 11 AND document LIKE '10%' THEN 'RUC10'
        WHEN length(document) = 11 AND document LIKE '20%' THEN 'RUC20'
    END AS tipo_documento,
    repeat('0', 8 - length(document)) || document AS num_documento,
    array_to_string(
        [upper(word[1:1]) || lower(word[2:])
         FOR word IN string_split(trim(raw.nombres, ' ') || ' ' || trim(raw.apellidos, ' '), ' ')],
        ' '
    ) AS nombre_completo,
    upper(trim(raw.tipo_cliente, ' ')) AS tipo_cliente
FROM latest
