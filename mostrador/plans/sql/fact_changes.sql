-- The rows that an incremental load merges into the fact, conflicts left out.
SELECT * FROM (
    SELECT DISTINCT periodo, p.* EXCLUDE (periodo, dias_envio), detalle_id, producto, unidades, subtotal
    FROM @silver_purchases_incremental AS p JOIN @merged_lines USING (factura)
    WHERE periodo BETWEEN '2025-04-01' AND '2025-06-01'
)
QUALIFY detalle_id IS NULL OR count(*) OVER (PARTITION BY detalle_id) = 1
