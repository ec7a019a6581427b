WITH $changed_exports,
rebuilt AS (
    WITH raw_orders AS (FROM changed_orders)
    FROM ($definitions FROM customer_mart)
)
SELECT
    customer_id,
    CASE WHEN was.segment IS NULL THEN 'insert' WHEN rebuilt.segment IS NULL THEN 'delete'
        ELSE 'update' END AS action,
    was.orders_count AS old_orders_count, rebuilt.orders_count AS new_orders_count,
    was.total_spent AS old_total_spent, rebuilt.total_spent AS new_total_spent,
    was.segment AS old_segment, rebuilt.segment AS new_segment
FROM customer_mart AS was
FULL JOIN rebuilt USING (customer_id)
WHERE was.orders_count IS DISTINCT FROM rebuilt.orders_count
    OR was.total_spent IS DISTINCT FROM rebuilt.total_spent
