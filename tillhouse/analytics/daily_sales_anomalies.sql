WITH grid AS (
    SELECT
        category,
        unnest(generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE
            AS order_date
    FROM (SELECT DISTINCT category FROM sales)
),
series AS (
    SELECT category, order_date, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS gmv
    FROM grid
    LEFT JOIN sales USING (category, order_date)
    GROUP BY ALL
),
compared AS (
    SELECT
        today.category, today.order_date, today.gmv,
        ((sum(past.gmv) - min(past.gmv) - max(past.gmv)) * 0.5)::DECIMAL(19, 3) AS baseline
    FROM series AS today
    JOIN series AS past
        ON past.category = today.category AND today.order_date - past.order_date IN (7, 14, 21, 28)
    WHERE today.order_date >= DATE '2023-12-29'
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN gmv > 2 * baseline THEN 'spike' WHEN gmv < 0.5 * baseline THEN 'drop'
        ELSE 'normal' END AS verdict
FROM compared
