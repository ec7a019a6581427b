WITH gaps AS (
    SELECT
        *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT region, customer_id, order_date FROM sales)
)
SELECT
    region, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_customers,
    count(gap) AS gap_count, avg(gap) AS mean_gap_days,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INTEGER AS median_gap_days,
    list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10]::INTEGER AS p90_gap_days
FROM gaps
GROUP BY region
