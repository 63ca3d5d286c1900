SELECT * FROM (VALUES
    ('bronze_compras', 'table', 16, NULL, (SELECT count(*) FROM compras_raw)),
    ('bronze_detalles', 'table', 10, NULL, (SELECT count(*) FROM detalles_raw)),
    ('silver_compras', 'table', 15, 'periodo', 0),
    ('silver_clientes', 'table', 6, NULL, 0),
    ('silver_productos', 'table', 5, NULL, 0),
    ('silver_detalles', 'table', 9, NULL, 0),
    ('gold_fact_compras', 'table', 18, 'periodo', 0),
    ('gold_dim_clientes', 'view', 5, NULL, 0),
    ('gold_dim_productos', 'view', 4, NULL, 0)
) AS objects (object_name, object_kind, column_count, partition_column, row_count)
