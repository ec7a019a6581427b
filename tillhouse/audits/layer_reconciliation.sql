WITH fates AS (
    SELECT
        order_day, amount,
        CASE
            WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR order_date IS NULL
                OR status IS NULL OR quantity <= 0 OR total_amount <= 0 THEN 'bronze_rejected'
            WHEN status <> 'paid' THEN 'not_paid'
            WHEN customer_id NOT IN (SELECT customer_id FROM accepted_customers)
                OR product_id NOT IN (SELECT product_id FROM accepted_products) THEN 'unmatched'
            WHEN order_day IS NULL OR amount = 0 THEN 'silver_rejected'
            ELSE 'silver'
        END AS fate
    FROM typed_orders
)
SELECT
    order_day AS order_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'bronze_rejected') AS bronze_rejected,
    count(*) FILTER (fate = 'not_paid') AS not_paid,
    count(*) FILTER (fate = 'unmatched') AS unmatched,
    count(*) FILTER (fate = 'silver_rejected') AS silver_rejected,
    count(*) FILTER (fate = 'silver') AS silver_rows,
    coalesce(sum(amount) FILTER (fate = 'silver'), 0)::DECIMAL(18, 2) AS gmv
FROM fates
GROUP BY order_day
