WITH idle AS (
    SELECT
        product_id, category,
        (
            SELECT max(order_date) FROM sales AS s
            WHERE s.product_id = p.product_id AND order_date < DATE '2024-03-02'
        ) AS last_sale_date,
        (
            SELECT count(*) FROM valid_events AS e
            WHERE e.product_id = p.product_id AND event_type = 'view'
                AND event_time::DATE BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
        ) AS views
    FROM raw_products AS p
    WHERE product_id NOT IN (
        SELECT product_id FROM sales
        WHERE order_date BETWEEN DATE '2024-03-02' AND DATE '2024-03-31'
    )
)
SELECT * EXCLUDE (views), (DATE '2024-03-31' - last_sale_date)::INTEGER AS idle_days, views
FROM idle
