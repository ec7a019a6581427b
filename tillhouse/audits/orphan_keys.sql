WITH orphans (dataset, key_column, missing_id) AS (
    SELECT 'orders', 'customer_id', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'orders', 'product_id', product_id
    FROM raw_orders ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'events', 'customer_id', customer_id
    FROM raw_events ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'events', 'product_id', product_id
    FROM raw_events ANTI JOIN raw_products USING (product_id)
)
SELECT dataset, key_column, missing_id, count(*) AS row_count FROM orphans GROUP BY ALL
