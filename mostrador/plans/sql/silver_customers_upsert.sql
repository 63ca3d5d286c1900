WITH source AS @silver_customers_full
SELECT * FROM source
UNION ALL
SELECT * FROM @silver_customers_full(compras_raw=compras_prev) ANTI JOIN source USING (cliente_id)
