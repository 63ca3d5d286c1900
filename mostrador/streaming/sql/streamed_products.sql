-- The products seen in the stream, without the ids of new ones.
SELECT producto, prior_id, line_count
FROM (SELECT producto, count(*) AS line_count FROM @named_lines GROUP BY producto)
LEFT JOIN (SELECT producto, min(producto_id) AS prior_id FROM productos_dim GROUP BY producto) USING (producto)
