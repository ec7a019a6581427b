WITH marts (dataset, row_count, money) AS (
    SELECT 'daily_sales', count(*), sum(gmv) FROM daily_mart
    UNION ALL SELECT 'customer_segments', count(*), sum(total_spent) FROM customer_mart
    UNION ALL SELECT 'product_performance', count(*), sum(revenue) FROM product_mart
),
datasets (layer, dataset, row_count, money) AS (
    SELECT 'bronze', 'customers', count(*), NULL FROM accepted_customers
    UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM accepted_products
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM accepted_orders
    UNION ALL SELECT 'bronze', 'events', count(*), NULL FROM accepted_events
    UNION ALL SELECT 'silver', 'orders_enriched', count(*), sum(total_amount) FROM sales
    UNION ALL SELECT 'gold', * FROM marts
    UNION ALL SELECT 'serving', * FROM marts
)
SELECT layer, dataset, row_count, money::DECIMAL(18, 2) AS money_total FROM datasets
