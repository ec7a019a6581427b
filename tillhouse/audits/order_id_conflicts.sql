SELECT
    order_id, count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
    min(order_day) AS first_order_date, max(order_day) AS last_order_date
FROM typed_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING customers > 1 OR count(DISTINCT order_day) > 1
