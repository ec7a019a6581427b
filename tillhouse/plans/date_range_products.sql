SELECT
    product_id, product_name, category,
    count(DISTINCT order_id) AS orders_count, sum(quantity)::BIGINT AS items_sold,
    sum(total_amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT customer_id) AS buyers
FROM sales
WHERE order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL
