WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM sound_paid_orders),
with_buyer AS (
    SELECT DISTINCT ON (line) line, change_type, customer_name, region
    FROM numbered
    JOIN (FROM customer_changes UNION ALL BY NAME FROM raw_customers) USING (customer_id)
    WHERE (changed_at::DATE > order_date) IS NOT TRUE
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
with_product AS (
    SELECT DISTINCT ON (line) *
    FROM numbered
    JOIN (FROM product_changes UNION ALL BY NAME FROM raw_products) USING (product_id)
    WHERE (changed_at::DATE > order_date) IS NOT TRUE
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
compared AS (
    SELECT
        order_date, category, total_amount,
        try((base_price::VARCHAR::DECIMAL(38, 18) * quantity::DECIMAL(38, 0))::DECIMAL(18, 2))
            AS listed
    FROM with_buyer AS c
    JOIN with_product AS p USING (line)
    WHERE c.change_type IS DISTINCT FROM 'delete' AND p.change_type IS DISTINCT FROM 'delete'
        AND customer_name IS NOT NULL AND region IS NOT NULL AND product_name IS NOT NULL
        AND category IS NOT NULL AND (base_price <= 0) IS NOT TRUE
)
SELECT
    strftime(order_date, '%Y%m')::INTEGER AS month_key, category, count(*) AS sale_rows,
    count(*) FILTER (total_amount < listed) AS discounted_rows,
    sum(listed)::DECIMAL(18, 2) AS list_value,
    sum(total_amount)::DECIMAL(18, 2) AS charged,
    (list_value - charged)::DOUBLE / nullif(list_value, 0) AS discount_rate
FROM compared
WHERE listed IS NOT NULL AND total_amount IS NOT NULL
GROUP BY month_key, category
