SELECT * FROM @silver_purchases_full(compras_raw=compras_prev)
WHERE periodo IS NULL OR periodo NOT BETWEEN '2025-04-01' AND '2025-06-01'
UNION ALL
SELECT * FROM @silver_purchases_full
WHERE periodo BETWEEN '2025-04-01' AND '2025-06-01'
