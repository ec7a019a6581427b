-- The raw exports after the latest change of each key.
latest_order_changes AS (
    SELECT DISTINCT ON (order_id, product_id) * FROM order_changes
    ORDER BY changed_at DESC, change_id DESC
),
changed_orders AS (
    SELECT * FROM raw_orders ANTI JOIN order_changes USING (order_id, product_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (changed_at, change_type) FROM latest_order_changes
    WHERE change_type <> 'delete'
),
changed_customers AS (
    SELECT customer_id, customer_name, region, registration_date
    FROM (
        SELECT DISTINCT ON (customer_id) *
        FROM (FROM customer_changes UNION ALL BY NAME FROM raw_customers)
        ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
    WHERE change_type IS DISTINCT FROM 'delete'
),
changed_products AS (
    SELECT product_id, product_name, category, base_price
    FROM (
        SELECT DISTINCT ON (product_id) *
        FROM (FROM product_changes UNION ALL BY NAME FROM raw_products)
        ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
    WHERE change_type IS DISTINCT FROM 'delete'
)
