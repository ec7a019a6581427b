WITH purchases AS (
    SELECT
        *, order_date = min(order_date) OVER (PARTITION BY customer_id) AS is_first,
        unnest(range(28))::INTEGER AS age
    FROM (SELECT DISTINCT region, customer_id, order_date FROM sales)
)
SELECT
    region, p.order_date + age AS order_date,
    count(DISTINCT customer_id) FILTER (age = 0) AS active_1d,
    count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
    count(DISTINCT customer_id) AS active_28d,
    count(*) FILTER (age = 0 AND is_first) AS first_time_customers
FROM purchases AS p
WHERE p.order_date + age <= (SELECT max(order_date) FROM sales)
GROUP BY ALL
