WITH ranked AS (
    SELECT
        *, row_number() OVER best_first AS position,
        (sum(revenue) OVER best_first)::DECIMAL(18, 2) AS cumulative_revenue,
        sum(revenue) OVER () AS total
    FROM (SELECT product_id, coalesce(revenue, 0)::DECIMAL(18, 2) AS revenue FROM product_mart)
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT
    * EXCLUDE (total),
    CASE WHEN cumulative_revenue - revenue < 0.8 * total THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
