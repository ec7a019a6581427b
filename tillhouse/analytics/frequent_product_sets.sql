WITH RECURSIVE members AS (SELECT DISTINCT order_id, product_id FROM sales),
subsets AS (
    SELECT order_id, [product_id] AS product_ids FROM members
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM subsets
    JOIN members USING (order_id)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
),
frequent AS (
    SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS orders_count
    FROM subsets
    WHERE len(product_ids) >= 2
    GROUP BY product_ids
    HAVING count(*) >= 3
),
by_member AS (SELECT *, unnest(product_ids) AS member FROM frequent)
SELECT
    *,
    NOT EXISTS (
        SELECT 1 FROM by_member AS larger
        WHERE larger.member = f.product_ids[1] AND larger.set_size > f.set_size
            AND list_has_all(larger.product_ids, f.product_ids)
    ) AS is_maximal
FROM frequent AS f
