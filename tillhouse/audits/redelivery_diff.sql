WITH redelivered AS (
    WITH raw_orders AS (FROM order_redelivery)
    FROM ($definitions FROM sales)
),
compared AS (
    SELECT *, 0 AS change FROM (FROM sales INTERSECT ALL FROM redelivered)
    UNION ALL
    SELECT *, -1 FROM (FROM sales EXCEPT ALL FROM redelivered)
    UNION ALL
    SELECT *, 1 FROM (FROM redelivered EXCEPT ALL FROM sales)
)
SELECT
    order_date,
    count(*) FILTER (change = 0) AS kept_rows,
    count(*) FILTER (change = -1) AS dropped_rows,
    count(*) FILTER (change = 1) AS added_rows,
    coalesce(sum(total_amount) FILTER (change = 0), 0)::DECIMAL(18, 2) AS kept_gmv,
    coalesce(sum(total_amount) FILTER (change = -1), 0)::DECIMAL(18, 2) AS dropped_gmv,
    coalesce(sum(total_amount) FILTER (change = 1), 0)::DECIMAL(18, 2) AS added_gmv,
    coalesce(sum(change * total_amount), 0)::DECIMAL(18, 2) AS gmv_change,
    max(change) = -1 AS withdrawn
FROM compared
WHERE order_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-01'
GROUP BY order_date
