WITH totals AS (
    SELECT producto, round(sum(subtotal::DECIMAL(38, 8)), 2) AS sales
    FROM @named_fact
    GROUP BY producto
    HAVING sales > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS sales_rank,
        sum(sales) OVER best_first AS so_far,
        sum(sales) OVER () AS everything
    FROM totals
    WINDOW best_first AS (ORDER BY sales DESC, producto)
)
SELECT
    producto,
    sales::DOUBLE AS total_sales,
    sales_rank,
    so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - sales) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - sales) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
