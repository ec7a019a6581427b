WITH findings (position, dataset, rule, column_name, violations) AS (
    VALUES
    (1, 'orders', 'integrity', 'customer_id',
        (SELECT count(*) FROM raw_orders ANTI JOIN raw_customers USING (customer_id))),
    (2, 'orders', 'integrity', 'product_id',
        (SELECT count(*) FROM raw_orders ANTI JOIN raw_products USING (product_id))),
    (3, 'silver_orders', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM unchecked_sales)),
    (4, 'silver_orders', 'no_nulls', 'order_id',
        (SELECT count(*) FROM unchecked_sales WHERE order_id IS NULL)),
    (5, 'silver_orders', 'no_nulls', 'customer_id',
        (SELECT count(*) FROM unchecked_sales WHERE customer_id IS NULL)),
    (6, 'silver_orders', 'no_nulls', 'product_id',
        (SELECT count(*) FROM unchecked_sales WHERE product_id IS NULL)),
    (7, 'silver_orders', 'no_nulls', 'order_date',
        (SELECT count(*) FROM unchecked_sales WHERE order_date IS NULL)),
    (8, 'silver_orders', 'positive', 'quantity',
        (SELECT count(*) FROM unchecked_sales WHERE quantity <= 0)),
    (9, 'silver_orders', 'positive', 'total_amount',
        (SELECT count(*) FROM unchecked_sales WHERE total_amount <= 0))
)
SELECT
    *,
    CASE WHEN violations > 0 THEN dataset || CASE rule
        WHEN 'not_empty' THEN ' is empty'
        WHEN 'no_nulls' THEN '.' || column_name || ' contains null values'
        WHEN 'positive' THEN '.' || column_name || ' must be positive'
        ELSE '.' || column_name || ' contains values missing in parent ' || column_name
    END END AS message,
    violations > 0 AND position = min(position) FILTER (violations > 0) OVER () AS stops_run
FROM findings
