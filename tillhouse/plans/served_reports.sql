WITH reports AS (
    SELECT 'daily_sales' AS report, * EXCLUDE (items_sold), gmv AS revenue FROM daily_mart
    UNION ALL BY NAME
    SELECT
        'segments' AS report, segment, count(*) AS customers,
        sum(total_spent)::DECIMAL(18, 2) AS revenue
    FROM customer_mart
    GROUP BY segment
    UNION ALL BY NAME
    SELECT
        'categories' AS report, category, sum(items_sold)::BIGINT AS items_sold,
        sum(revenue)::DECIMAL(18, 2) AS revenue
    FROM product_mart
    GROUP BY category
)
SELECT
    report,
    rank() OVER (PARTITION BY report ORDER BY order_date, revenue DESC NULLS LAST) AS position,
    order_date, region, category, segment, orders_count, customers, items_sold, revenue,
    avg_order_value
FROM reports
