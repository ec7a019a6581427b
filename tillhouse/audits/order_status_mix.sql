WITH counted AS (
    SELECT
        strftime(order_day, '%Y%m')::INTEGER AS month_key, category,
        count(*) FILTER (status = 'paid') AS paid_rows,
        count(*) FILTER (status = 'cancelled') AS cancelled_rows,
        count(*) FILTER (status = 'refunded') AS refunded_rows,
        count(*) - paid_rows - cancelled_rows - refunded_rows AS other_rows,
        nullif(paid_rows + cancelled_rows + refunded_rows, 0)::DOUBLE AS n
    FROM typed_orders
    LEFT JOIN raw_products USING (product_id)
    WHERE order_day IS NOT NULL
    GROUP BY month_key, category
)
SELECT
    * EXCLUDE (n),
    (cancelled_rows + refunded_rows) / n AS loss_rate,
    pow(paid_rows - 0.88 * n, 2) / (0.88 * n) + pow(cancelled_rows - 0.08 * n, 2) / (0.08 * n)
    + pow(refunded_rows - 0.04 * n, 2) / (0.04 * n) AS drift
FROM counted
