WITH kept AS (
    SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, count(*) AS copies
    FROM sales
    GROUP BY ALL
)
SELECT
    order_date, sum(copies)::BIGINT AS sale_rows, count(*) AS kept_rows,
    coalesce(sum(total_amount * copies), 0)::DECIMAL(18, 2) AS gmv,
    coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS kept_gmv,
    (gmv - kept_gmv)::DECIMAL(18, 2) AS overstated
FROM kept
GROUP BY order_date
