WITH members AS (
    SELECT
        customer_id, registration_day, strftime(registration_day, '%Y%m')::INTEGER AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', registration_day)) AS cohort_size
    FROM typed_customers
    WHERE registration_day IS NOT NULL
),
months AS (
    SELECT
        cohort_month, date_diff('month', registration_day, order_date)::INTEGER AS month_offset,
        cohort_size, count(DISTINCT customer_id) AS active_customers,
        active_customers / cohort_size AS retention,
        coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM sales
    JOIN members USING (customer_id)
    WHERE month_offset >= 0
    GROUP BY cohort_month, month_offset, cohort_size
)
SELECT
    *,
    (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_offset))::DECIMAL(18, 2)
        AS cumulative_revenue
FROM months
