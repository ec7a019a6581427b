WITH judged AS (
    SELECT 'customers' AS dataset, [
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(customer_name IS NULL, 'null_customer_name', NULL),
        if(region IS NULL, 'null_region', NULL)
    ] AS reasons
    FROM raw_customers
    UNION ALL
    SELECT 'products', [
        if(product_id IS NULL, 'null_product_id', NULL),
        if(product_name IS NULL, 'null_product_name', NULL),
        if(category IS NULL, 'null_category', NULL),
        if(base_price <= 0, 'nonpositive_base_price', NULL)
    ]
    FROM raw_products
    UNION ALL
    SELECT 'orders', [
        if(order_id IS NULL, 'null_order_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(product_id IS NULL, 'null_product_id', NULL),
        if(order_date IS NULL, 'null_order_date', NULL),
        if(status IS NULL, 'null_status', NULL),
        if(quantity <= 0, 'nonpositive_quantity', NULL),
        if(total_amount <= 0, 'nonpositive_total_amount', NULL)
    ]
    FROM raw_orders
    UNION ALL
    SELECT 'events', [
        if(event_id IS NULL, 'null_event_id', NULL),
        if(customer_id IS NULL, 'null_customer_id', NULL),
        if(event_time IS NULL, 'null_event_time', NULL),
        if(event_type IS NULL, 'null_event_type', NULL)
    ]
    FROM typed_events
)
SELECT
    dataset, reason, count(*) AS rejected_rows,
    count(*) FILTER (list_count(reasons) = 1) AS only_reason_rows
FROM (SELECT *, unnest(reasons) AS reason FROM judged)
WHERE reason IS NOT NULL
GROUP BY dataset, reason
