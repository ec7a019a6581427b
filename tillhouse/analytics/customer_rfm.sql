WITH buyers AS (
    SELECT
        customer_id,
        ((SELECT max(order_date) FROM sales) - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS orders_count,
        coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS total_spent,
        count(*) OVER () AS n
    FROM sales
    GROUP BY customer_id
)
SELECT
    * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // n)::INTEGER AS monetary_score
FROM buyers
