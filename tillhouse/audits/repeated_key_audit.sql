SELECT
    'orders' AS dataset, order_id AS record_id, product_id, count(*) AS copies,
    count(DISTINCT (customer_id, order_date, quantity, total_amount, status)) AS versions
FROM raw_orders
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY order_id, product_id
HAVING count(*) > 1
UNION ALL
SELECT
    'events', event_id, NULL, count(*),
    count(DISTINCT (customer_id, event_time, event_type, product_id))
FROM raw_events
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING count(*) > 1
