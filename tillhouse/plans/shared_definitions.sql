-- The raw exports with strictly parsed dates and exact money, the sales, and the valid events.
WITH typed_orders AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN TRY_CAST(order_date AS DATE) END AS order_day,
        TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18, 2)) AS amount
    FROM raw_orders
),
typed_customers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d')
            AND registration_date >= '0001'
            THEN TRY_CAST(registration_date AS DATE) END AS registration_day
    FROM raw_customers
),
typed_products AS (
    SELECT *, TRY_CAST(CAST(base_price AS VARCHAR) AS DECIMAL(18, 2)) AS price FROM raw_products
),
typed_events AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND event_time >= '0001'
            THEN TRY_CAST(event_time AS TIMESTAMP) END AS event_time
    )
    FROM raw_events
),
accepted_customers AS (
    SELECT * FROM typed_customers
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND region IS NOT NULL
),
accepted_products AS (
    SELECT * FROM typed_products
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
        AND (base_price <= 0) IS NOT TRUE
),
accepted_orders AS (
    SELECT * FROM typed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
        AND order_date IS NOT NULL AND status IS NOT NULL
        AND (quantity <= 0 OR total_amount <= 0) IS NOT TRUE
),
accepted_events AS (
    SELECT event_id, customer_id, event_time, event_type, product_id FROM typed_events
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_time IS NOT NULL
        AND event_type IS NOT NULL
),
valid_events AS (SELECT DISTINCT * FROM accepted_events),
sound_paid_orders AS (
    SELECT
        order_id, customer_id, product_id, order_day AS order_date,
        TRY_CAST(quantity AS INTEGER) AS quantity, status, amount AS total_amount
    FROM accepted_orders
    WHERE status = 'paid' AND order_day IS NOT NULL AND (amount <= 0) IS NOT TRUE
),
sales AS (
    SELECT
        o.*, customer_name, region, registration_day AS registration_date,
        product_name, category, price AS base_price
    FROM sound_paid_orders AS o
    JOIN accepted_customers USING (customer_id)
    JOIN accepted_products USING (product_id)
),
-- Paid rows with a named customer and product, before any rule is applied.
unchecked_sales AS (
    SELECT
        order_id, customer_id, product_id, order_day AS order_date, quantity,
        amount AS total_amount, region, category
    FROM typed_orders
    JOIN raw_customers USING (customer_id)
    JOIN raw_products USING (product_id)
    WHERE status = 'paid' AND customer_name IS NOT NULL AND product_name IS NOT NULL
),
-- Averages use whole cents, because dividing decimals would go through doubles.
daily_mart AS (
    SELECT
        order_date, region, category,
        count(DISTINCT order_id) AS orders_count,
        count(DISTINCT customer_id) AS active_customers,
        sum(quantity)::BIGINT AS items_sold,
        sum(total_amount)::DECIMAL(18, 2) AS gmv,
        ((((gmv * 200)::HUGEINT + orders_count) // (2 * orders_count))::BIGINT * 0.01)
            ::DECIMAL(18, 2) AS avg_order_value
    FROM sales
    GROUP BY order_date, region, category
),
customer_mart AS (
    SELECT
        customer_id, customer_name, region,
        count(DISTINCT order_id) AS orders_count,
        sum(total_amount)::DECIMAL(18, 2) AS total_spent,
        ((((total_spent * 200)::HUGEINT + orders_count) // (2 * orders_count))::BIGINT * 0.01)
            ::DECIMAL(18, 2) AS avg_order_value,
        CASE WHEN total_spent >= 50000 THEN 'high_value' WHEN orders_count >= 3 THEN 'regular'
            ELSE 'new_or_low_activity' END AS segment
    FROM sales
    GROUP BY customer_id, customer_name, region
),
product_mart AS (
    SELECT
        product_id, product_name, category,
        count(DISTINCT order_id) AS orders_count,
        sum(quantity)::BIGINT AS items_sold,
        sum(total_amount)::DECIMAL(18, 2) AS revenue,
        count(DISTINCT customer_id) AS buyers
    FROM sales
    GROUP BY product_id, product_name, category
)
