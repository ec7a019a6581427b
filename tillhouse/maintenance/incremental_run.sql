WITH $changed_exports
SELECT
    mart, order_date, region, category, customer_id, product_id, segment, orders_count, revenue
FROM (
    WITH raw_orders AS (FROM changed_orders),
        raw_customers AS (FROM changed_customers),
        raw_products AS (FROM changed_products)
    FROM (
        $definitions
        SELECT 'daily_sales' AS mart, *, gmv AS revenue FROM daily_mart
        UNION ALL BY NAME
        SELECT 'customer_segments' AS mart, *, total_spent AS revenue FROM customer_mart
        UNION ALL BY NAME
        SELECT 'product_performance' AS mart, * FROM product_mart
    )
)
