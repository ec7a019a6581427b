WITH new_sales AS (
    WITH raw_orders AS (FROM order_redelivery)
    FROM ($definitions FROM sales)
),
kept AS (
    SELECT *, true AS redelivered FROM new_sales
    UNION ALL SELECT *, false FROM sales ANTI JOIN new_sales USING (order_date)
)
SELECT
    order_date, redelivered, count(*) AS sale_rows, count(DISTINCT order_id) AS orders_count,
    sum(total_amount)::DECIMAL(18, 2) AS gmv
FROM kept
GROUP BY ALL
