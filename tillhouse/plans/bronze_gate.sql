WITH findings (position, dataset, rule, column_name, violations) AS (
    VALUES
    (1, 'customers', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM raw_customers)),
    (2, 'products', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM raw_products)),
    (3, 'orders', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM raw_orders)),
    (4, 'events', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM typed_events)),
    (5, 'customers', 'no_nulls', 'customer_id',
        (SELECT count(*) FROM raw_customers WHERE customer_id IS NULL)),
    (6, 'customers', 'no_nulls', 'customer_name',
        (SELECT count(*) FROM raw_customers WHERE customer_name IS NULL)),
    (7, 'customers', 'no_nulls', 'region',
        (SELECT count(*) FROM raw_customers WHERE region IS NULL)),
    (8, 'products', 'no_nulls', 'product_id',
        (SELECT count(*) FROM raw_products WHERE product_id IS NULL)),
    (9, 'products', 'no_nulls', 'product_name',
        (SELECT count(*) FROM raw_products WHERE product_name IS NULL)),
    (10, 'products', 'no_nulls', 'category',
        (SELECT count(*) FROM raw_products WHERE category IS NULL)),
    (11, 'orders', 'no_nulls', 'order_id',
        (SELECT count(*) FROM raw_orders WHERE order_id IS NULL)),
    (12, 'orders', 'no_nulls', 'customer_id',
        (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL)),
    (13, 'orders', 'no_nulls', 'product_id',
        (SELECT count(*) FROM raw_orders WHERE product_id IS NULL)),
    (14, 'orders', 'no_nulls', 'order_date',
        (SELECT count(*) FROM raw_orders WHERE order_date IS NULL)),
    (15, 'orders', 'no_nulls', 'status',
        (SELECT count(*) FROM raw_orders WHERE status IS NULL)),
    (16, 'events', 'no_nulls', 'event_id',
        (SELECT count(*) FROM typed_events WHERE event_id IS NULL)),
    (17, 'events', 'no_nulls', 'customer_id',
        (SELECT count(*) FROM typed_events WHERE customer_id IS NULL)),
    (18, 'events', 'no_nulls', 'event_time',
        (SELECT count(*) FROM typed_events WHERE event_time IS NULL)),
    (19, 'events', 'no_nulls', 'event_type',
        (SELECT count(*) FROM typed_events WHERE event_type IS NULL)),
    (20, 'products', 'positive', 'base_price',
        (SELECT count(*) FROM raw_products WHERE base_price <= 0)),
    (21, 'orders', 'positive', 'quantity',
        (SELECT count(*) FROM raw_orders WHERE quantity <= 0)),
    (22, 'orders', 'positive', 'total_amount',
        (SELECT count(*) FROM raw_orders WHERE total_amount <= 0))
)
SELECT
    *,
    CASE WHEN violations > 0 THEN dataset || CASE rule
        WHEN 'not_empty' THEN ' is empty'
        WHEN 'no_nulls' THEN '.' || column_name || ' contains null values'
        WHEN 'positive' THEN '.' || column_name || ' must be positive'
    END END AS message,
    violations > 0 AND position = min(position) FILTER (violations > 0) OVER () AS stops_run
FROM findings
