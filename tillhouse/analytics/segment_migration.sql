WITH month_ends AS (
    SELECT last_day(unnest(generate_series(DATE '2023-11-01', DATE '2024-03-01', INTERVAL 1 MONTH)))
        AS month_end
),
standing AS (
    SELECT
        customer_id, strftime(month_end, '%Y%m')::INTEGER AS month_key,
        CASE WHEN sum(total_amount) >= 50000 THEN 'high_value'
            WHEN count(DISTINCT order_id) >= 3 THEN 'regular'
            ELSE 'new_or_low_activity' END AS to_segment
    FROM sales
    JOIN month_ends ON order_date <= month_end
    GROUP BY customer_id, month_key
),
moves AS (
    SELECT
        *,
        lag(to_segment, 1, 'none') OVER (PARTITION BY customer_id ORDER BY month_key)
            AS from_segment
    FROM standing
)
SELECT month_key, from_segment, to_segment, count(*) AS customers
FROM moves
WHERE month_key >= 202312
GROUP BY ALL
