WITH moments AS (
    SELECT
        *,
        event_time - lag(event_time) OVER (PARTITION BY customer_id ORDER BY event_time) AS pause
    FROM (SELECT DISTINCT customer_id, event_time FROM valid_events)
),
numbered AS (
    SELECT
        customer_id, event_time,
        count(*) FILTER (pause IS NULL OR pause > INTERVAL 1800 SECOND)
            OVER (PARTITION BY customer_id ORDER BY event_time) AS visit
    FROM moments
)
SELECT
    customer_id, visit::INTEGER AS session_number,
    min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    any_value(product_id ORDER BY event_time, event_id, product_id) AS entry_product_id
FROM valid_events
JOIN numbered USING (customer_id, event_time)
GROUP BY ALL
