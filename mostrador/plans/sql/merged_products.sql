-- The inherited dimension after merging the current products, without the ids of new ones.
SELECT
    target.producto_id AS prior_id,
    coalesce(source.producto, target.producto) AS producto,
    if(source.producto IS NULL, target.categoria, source.categoria) AS categoria,
    if(source.producto IS NULL, target.subcategoria, source.subcategoria) AS subcategoria
FROM productos_dim AS target FULL JOIN @product_catalog AS source ON target.producto = source.producto
