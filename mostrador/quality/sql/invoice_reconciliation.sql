WITH stated AS (
    SELECT factura, trim(raw.subtotal, ' ') AS amount FROM @typed_purchases WHERE factura IS NOT NULL
), headers AS (
    SELECT
        factura,
        count(*) AS purchases,
        round(sum(try_cast(try_cast(amount AS DOUBLE) AS DECIMAL(38, 8))) FILTER (
            amount SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
        ), 2) AS header_sum
    FROM stated
    GROUP BY factura
), details AS (
    SELECT
        factura,
        count(*) AS lines,
        round(sum(subtotal::DECIMAL(38, 8)), 2) AS line_sum,
        bool_or(subtotal IS NULL) AS has_unpriced
    FROM @named_lines
    WHERE factura IS NOT NULL
    GROUP BY factura
)
SELECT
    factura,
    coalesce(purchases, 0) AS purchase_count,
    coalesce(lines, 0) AS line_count,
    header_sum::DOUBLE AS header_total,
    line_sum::DOUBLE AS line_total,
    CASE
        WHEN purchases IS NULL THEN 'no_purchase'
        WHEN lines IS NULL THEN 'no_lines'
        WHEN purchases > 1 THEN 'repeated'
        WHEN header_sum IS NULL OR has_unpriced THEN 'unpriced'
        WHEN header_sum <> line_sum THEN 'mismatch'
        ELSE 'ok'
    END AS outcome
FROM headers FULL JOIN details USING (factura)
