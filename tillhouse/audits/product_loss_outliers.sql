WITH counted AS (
    SELECT
        product_id, category, count(DISTINCT order_id) AS n,
        count(DISTINCT order_id) FILTER (status <> 'paid') AS lost
    FROM raw_orders
    JOIN raw_products USING (product_id)
    WHERE status IN ('paid', 'cancelled', 'refunded') AND order_id IS NOT NULL
    GROUP BY product_id, category
),
rated AS (
    SELECT *, sum(lost) OVER own / sum(n) OVER own AS p
    FROM counted
    WINDOW own AS (PARTITION BY category)
),
tested AS (
    SELECT
        *,
        CASE WHEN p IN (0, 1) THEN 1 ELSE list_sum([
            exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(p) + (n - k) * ln(1 - p))
            FOR k IN range(lost, n + 1)
        ]) END AS p_value
    FROM rated
),
bounded AS (SELECT *, 0.1 * cume_dist() OVER (ORDER BY p_value) AS bound FROM tested)
SELECT
    product_id, category, n AS orders_count, lost AS lost_orders, p AS category_loss_rate, p_value
FROM tested
WHERE p_value <= (SELECT max(p_value) FROM bounded WHERE p_value <= bound)
