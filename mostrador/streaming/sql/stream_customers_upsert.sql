SELECT * FROM @silver_customers_full(compras_raw=compras_feed)
