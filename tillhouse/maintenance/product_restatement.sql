WITH $changed_exports,
rebuilt AS (
    WITH raw_products AS (FROM changed_products)
    FROM ($definitions FROM product_mart)
)
SELECT
    product_id,
    CASE WHEN was.category IS NULL THEN 'insert' WHEN rebuilt.category IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    was.category AS old_category, rebuilt.category AS new_category,
    coalesce(was.revenue, rebuilt.revenue) AS revenue
FROM product_mart AS was
FULL JOIN rebuilt USING (product_id)
WHERE was.category IS DISTINCT FROM rebuilt.category
    OR was.product_name IS DISTINCT FROM rebuilt.product_name
