WITH closed AS (
    SELECT customer_id AS closed_id
    FROM customer_changes
    GROUP BY customer_id
    HAVING last(change_type ORDER BY changed_at, change_id) = 'delete'
),
held (dataset, customer_id) AS (
    SELECT 'customers', customer_id FROM raw_customers
    UNION ALL SELECT 'orders', customer_id FROM raw_orders
    UNION ALL SELECT 'events', customer_id FROM raw_events
    UNION ALL SELECT 'orders_enriched', customer_id FROM sales
    UNION ALL SELECT 'customer_segments', customer_id FROM customer_mart
)
SELECT
    dataset, count(*) AS rows_before, count(closed_id) AS rows_removed,
    rows_before - rows_removed AS rows_after, count(DISTINCT closed_id) AS customers_removed
FROM held
LEFT JOIN closed ON customer_id = closed_id
GROUP BY dataset
