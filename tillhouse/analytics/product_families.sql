WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM sales)
),
linked AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.orders, b.orders
    HAVING count(*) >= 2 AND 20 * count(*) >= greatest(a.orders, b.orders)
),
reached AS (
    SELECT DISTINCT product_id, product_id AS here FROM members
    UNION
    SELECT product_id, there FROM reached JOIN linked USING (here)
)
SELECT
    product_id, min(here) AS family_id, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE linked.here = product_id) AS links
FROM reached
GROUP BY product_id
