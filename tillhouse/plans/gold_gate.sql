WITH by_day AS (
    SELECT
        order_date, region, category,
        count(DISTINCT order_id) AS orders_count, sum(total_amount) AS gmv
    FROM unchecked_sales GROUP BY ALL
),
by_customer AS (
    SELECT
        customer_id,
        CASE WHEN sum(total_amount) >= 50000 THEN 'high_value'
            WHEN count(DISTINCT order_id) >= 3 THEN 'regular'
            ELSE 'new_or_low_activity' END AS segment
    FROM unchecked_sales GROUP BY customer_id
),
by_product AS (
    SELECT product_id, category, sum(total_amount) AS revenue FROM unchecked_sales GROUP BY ALL
),
findings (position, dataset, rule, column_name, violations) AS (
    VALUES
    (1, 'silver_orders', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM unchecked_sales)),
    (2, 'daily_sales', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM by_day)),
    (3, 'daily_sales', 'no_nulls', 'order_date',
        (SELECT count(*) FROM by_day WHERE order_date IS NULL)),
    (4, 'daily_sales', 'no_nulls', 'region',
        (SELECT count(*) FROM by_day WHERE region IS NULL)),
    (5, 'daily_sales', 'no_nulls', 'category',
        (SELECT count(*) FROM by_day WHERE category IS NULL)),
    (6, 'daily_sales', 'positive', 'orders_count',
        (SELECT count(*) FROM by_day WHERE orders_count <= 0)),
    (7, 'daily_sales', 'positive', 'gmv',
        (SELECT count(*) FROM by_day WHERE gmv <= 0)),
    (8, 'customer_segments', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM by_customer)),
    (9, 'customer_segments', 'no_nulls', 'customer_id',
        (SELECT count(*) FROM by_customer WHERE customer_id IS NULL)),
    (10, 'customer_segments', 'no_nulls', 'segment',
        (SELECT count(*) FROM by_customer WHERE segment IS NULL)),
    (11, 'product_performance', 'not_empty', '',
        (SELECT (count(*) = 0)::BIGINT FROM by_product)),
    (12, 'product_performance', 'no_nulls', 'product_id',
        (SELECT count(*) FROM by_product WHERE product_id IS NULL)),
    (13, 'product_performance', 'no_nulls', 'category',
        (SELECT count(*) FROM by_product WHERE category IS NULL)),
    (14, 'product_performance', 'positive', 'revenue',
        (SELECT count(*) FROM by_product WHERE revenue <= 0))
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
