SELECT
    month_key, region, category,
    count(DISTINCT order_id) AS orders_count, count(DISTINCT customer_id) AS active_customers,
    sum(quantity)::BIGINT AS items_sold, sum(total_amount)::DECIMAL(18, 2) AS gmv,
    ((((gmv * 200)::HUGEINT + orders_count) // (2 * orders_count))::BIGINT * 0.01)
        ::DECIMAL(18, 2) AS avg_order_value
FROM (SELECT *, strftime(order_date, '%Y%m')::INTEGER AS month_key FROM sales)
GROUP BY CUBE (month_key, region, category)
HAVING count(*) > 0
