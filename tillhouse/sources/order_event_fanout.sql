WITH dated AS (SELECT * FROM typed_orders WHERE order_id IS NOT NULL AND order_day IS NOT NULL),
steps AS (
    SELECT *, 'view' AS event_type, 2 AS ids_before, 8 AS minutes_before FROM dated
    UNION ALL SELECT *, 'add_to_cart', 1, 4 FROM dated
    UNION ALL SELECT *, 'purchase', 0, 0 FROM dated WHERE status = 'paid'
)
SELECT
    TRY_CAST(3 * order_id::HUGEINT - ids_before AS BIGINT) AS event_id, customer_id,
    order_day::TIMESTAMP - to_minutes(minutes_before) AS event_time, event_type, product_id
FROM steps
