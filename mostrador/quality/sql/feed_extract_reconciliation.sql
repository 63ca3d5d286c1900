WITH feed AS (
    SELECT venta_id, min(periodo) AS periodo, max(if(estado BETWEEN 1 AND 5, estado, 0)) AS status
    FROM @typed_purchases(compras_raw=compras_feed)
    WHERE venta_id IS NOT NULL
    GROUP BY venta_id
), extracted AS (
    SELECT venta_id, min(periodo) AS periodo, max(if(estado BETWEEN 1 AND 5, estado, 0)) AS status
    FROM @typed_purchases
    WHERE venta_id IS NOT NULL
    GROUP BY venta_id
)
SELECT
    least(feed.periodo, extracted.periodo) AS periodo,
    count(*) FILTER (feed.status = extracted.status) AS agrees,
    count(*) FILTER (feed.status < extracted.status) AS feed_behind,
    count(*) FILTER (feed.status > extracted.status) AS feed_ahead,
    count(*) FILTER (feed.status IS NULL) AS not_in_feed,
    count(*) FILTER (extracted.status IS NULL) AS not_in_extract
FROM feed FULL JOIN extracted USING (venta_id)
GROUP BY 1
