SELECT
    order_id, customer_id, product_id, order_date, quantity, total_amount, status,
    concat_ws(
        ',',
        CASE WHEN order_id IS NULL THEN 'null_order_id' END,
        CASE WHEN customer_id IS NULL THEN 'null_customer_id' END,
        CASE WHEN product_id IS NULL THEN 'null_product_id' END,
        CASE WHEN order_date IS NULL THEN 'null_order_date' END,
        CASE WHEN status IS NULL THEN 'null_status' END,
        CASE WHEN order_date IS NOT NULL AND order_day IS NULL THEN 'bad_date' END,
        CASE WHEN quantity <= 0 THEN 'nonpositive_quantity' END,
        CASE WHEN total_amount <= 0 OR amount <= 0 THEN 'nonpositive_amount' END,
        CASE WHEN customer_id IS NOT NULL
            AND customer_id NOT IN (SELECT customer_id FROM accepted_customers)
            THEN 'unknown_customer' END,
        CASE WHEN product_id IS NOT NULL
            AND product_id NOT IN (SELECT product_id FROM accepted_products)
            THEN 'unknown_product' END
    ) AS reasons
FROM typed_orders
WHERE reasons <> ''
