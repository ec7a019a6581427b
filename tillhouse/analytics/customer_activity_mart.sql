WITH buying AS (
    SELECT
        customer_id, count(DISTINCT order_id) AS orders, sum(total_amount) AS spent,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM sales
    GROUP BY customer_id
),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM sales
    GROUP BY customer_id, category
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY coalesce(sum(total_amount), 0) DESC, category
    )
),
browsing AS (
    SELECT
        customer_id, count(*) FILTER (event_type = 'view') AS viewed,
        count(*) FILTER (event_type = 'add_to_cart') AS carted,
        count(DISTINCT event_time::DATE) AS dates, max(event_time) AS last_event_time
    FROM valid_events
    GROUP BY customer_id
)
SELECT
    customer_id, coalesce(orders, 0) AS orders_count,
    coalesce(spent, 0)::DECIMAL(18, 2) AS total_spent, first_order_date, last_order_date,
    top_category, coalesce(viewed, 0) AS views, coalesce(carted, 0) AS carts,
    coalesce(dates, 0) AS active_days, last_event_time
FROM raw_customers
LEFT JOIN buying USING (customer_id)
LEFT JOIN favourites USING (customer_id)
LEFT JOIN browsing USING (customer_id)
