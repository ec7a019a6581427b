SELECT
    event_time::DATE AS event_date, product_id, event_type, count(*) AS event_count,
    count(DISTINCT customer_id) AS customers, event_date < DATE '2024-02-01' AS expired
FROM accepted_events
GROUP BY event_date, product_id, event_type
