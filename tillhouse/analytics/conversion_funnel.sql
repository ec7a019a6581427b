WITH journeys AS (
    SELECT customer_id, product_id, event_time::DATE AS view_date, min(event_time) AS started
    FROM valid_events
    WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY ALL
),
carts AS (
    SELECT *, (
        SELECT min(event_time) FROM valid_events AS e
        WHERE e.customer_id = j.customer_id AND e.product_id = j.product_id
            AND event_type = 'add_to_cart'
            AND event_time BETWEEN started AND started + INTERVAL 24 HOUR
    ) AS cart_time
    FROM journeys AS j
),
outcomes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM valid_events AS e
        WHERE e.customer_id = c.customer_id AND e.product_id = c.product_id
            AND event_type = 'purchase'
            AND event_time BETWEEN cart_time AND started + INTERVAL 24 HOUR
    ) AS bought
    FROM carts AS c
)
SELECT
    view_date, category, count(*) AS viewed, count(cart_time) AS carted,
    count(*) FILTER (bought) AS purchased, purchased / viewed AS conversion_rate
FROM outcomes
LEFT JOIN raw_products USING (product_id)
GROUP BY view_date, category
