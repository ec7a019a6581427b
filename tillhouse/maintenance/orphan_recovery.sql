WITH $changed_exports,
rebuilt AS (
    WITH raw_customers AS (FROM changed_customers), raw_products AS (FROM changed_products)
    FROM ($definitions FROM sales)
)
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, region, category
FROM rebuilt
ANTI JOIN sales USING (customer_id, product_id)
