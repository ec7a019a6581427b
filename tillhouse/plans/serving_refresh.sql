WITH served (table_name, month_key, orders_count, money) AS (
    SELECT 'daily_sales', strftime(order_date, '%Y%m')::INTEGER, orders_count, gmv FROM daily_mart
    UNION ALL SELECT 'customer_segments', 0, orders_count, total_spent FROM customer_mart
    UNION ALL SELECT 'product_performance', 0, orders_count, revenue FROM product_mart
)
SELECT
    table_name, month_key, count(*) AS row_count, sum(orders_count)::BIGINT AS orders_total,
    sum(money)::DECIMAL(18, 2) AS money_total
FROM served
GROUP BY ALL
