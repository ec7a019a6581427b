SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, status
FROM accepted_orders
