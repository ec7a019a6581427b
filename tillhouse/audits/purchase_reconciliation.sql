WITH sold AS (
    SELECT order_date AS activity_date, customer_id, product_id, count(DISTINCT order_id) AS n
    FROM sales
    GROUP BY ALL
),
tracked AS (
    SELECT event_time::DATE AS activity_date, customer_id, product_id, count(DISTINCT event_id) AS n
    FROM valid_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    activity_date, customer_id, product_id,
    coalesce(sold.n, 0) AS orders_count, coalesce(tracked.n, 0) AS purchase_events,
    CASE WHEN tracked.n IS NULL THEN 'untracked' WHEN sold.n IS NULL THEN 'no_sale'
        ELSE 'count_differs' END AS finding
FROM sold
FULL JOIN tracked USING (activity_date, customer_id, product_id)
WHERE sold.n IS DISTINCT FROM tracked.n
