WITH grid AS (
    SELECT
        *,
        unnest(generate_series(DATE '2023-12-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS today
    FROM (SELECT DISTINCT region, category FROM sales)
),
totals AS (
    SELECT
        region, category, today,
        coalesce(sum(gmv) FILTER (order_date = today), 0) AS that_day,
        coalesce(sum(gmv) FILTER (today - order_date BETWEEN 0 AND 6), 0) AS that_week,
        coalesce(sum(gmv) FILTER (today - order_date BETWEEN 7 AND 13), 0) AS week_before,
        coalesce(sum(gmv) FILTER (order_date BETWEEN date_trunc('month', today) AND today), 0)
            AS that_month
    FROM grid
    JOIN daily_mart USING (region, category)
    GROUP BY ALL
)
SELECT
    region, category, today AS order_date, that_day::DECIMAL(18, 2) AS gmv,
    that_week::DECIMAL(18, 2) AS gmv_7d, that_month::DECIMAL(18, 2) AS gmv_month_to_date,
    (that_week - week_before)::DOUBLE / nullif(week_before, 0)::DOUBLE AS week_growth
FROM totals
