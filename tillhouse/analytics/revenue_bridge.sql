WITH sold AS (
    SELECT
        date_trunc('month', order_date) AS month, category, product_id,
        sum(total_amount) AS total,
        sum(total_amount) FILTER (quantity IS NOT NULL) AS amount,
        sum(total_amount) FILTER (quantity IS NULL) AS other,
        sum(quantity) FILTER (total_amount IS NOT NULL) AS items
    FROM sales
    GROUP BY month, category, product_id
),
products AS (
    SELECT
        month, category, earlier, sold,
        sold.items - earlier.items AS more,
        sign(more) * 0.01 * (
            ((earlier.amount * 200)::HUGEINT * abs(more) + earlier.items) // (2 * earlier.items)
        )::BIGINT AS by_volume
    FROM sold
    FULL JOIN (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM sold) AS earlier
        USING (month, category, product_id)
)
SELECT
    strftime(month, '%Y%m')::INTEGER AS month_key, category,
    coalesce(sum(earlier.total), 0)::DECIMAL(18, 2) AS previous_revenue,
    coalesce(sum(sold.amount) FILTER (earlier.amount IS NULL), 0)::DECIMAL(18, 2) AS gained,
    coalesce(-sum(earlier.amount) FILTER (sold.amount IS NULL), 0)::DECIMAL(18, 2) AS lost,
    coalesce(sum(by_volume), 0)::DECIMAL(18, 2) AS volume,
    coalesce(sum(sold.amount - earlier.amount - by_volume), 0)::DECIMAL(18, 2) AS price,
    (coalesce(sum(sold.other), 0) - coalesce(sum(earlier.other), 0))::DECIMAL(18, 2) AS unpriced,
    coalesce(sum(sold.total), 0)::DECIMAL(18, 2) AS revenue
FROM products
WHERE month BETWEEN '2024-01-01' AND '2024-03-01'
GROUP BY month, category
