SELECT
    cliente_id,
    document AS full_document,
    document[1:8] AS num_documento,
    'DNI' AS tipo_documento,
    length(document) > 8 AS was_cut,
    count(DISTINCT document) OVER (PARTITION BY document[1:8]) AS colliding_documents
FROM (SELECT cliente_id, num_documento AS document FROM @silver_customers_full)
