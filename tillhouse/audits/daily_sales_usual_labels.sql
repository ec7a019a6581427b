WITH regions AS (
    SELECT
        region,
        first(region) OVER (
            PARTITION BY lower(nfc_normalize(trim(region, ' '))) ORDER BY count(*) DESC, region
        ) AS usual
    FROM raw_customers
    GROUP BY region
),
categories AS (
    SELECT
        category,
        first(category) OVER (
            PARTITION BY lower(nfc_normalize(trim(category, ' '))) ORDER BY count(*) DESC, category
        ) AS usual
    FROM raw_products
    GROUP BY category
),
raw_customers AS (
    SELECT customer_id, customer_name, usual AS region, registration_date
    FROM main.raw_customers LEFT JOIN regions USING (region)
),
raw_products AS (
    SELECT product_id, product_name, usual AS category, base_price
    FROM main.raw_products LEFT JOIN categories USING (category)
)
SELECT * FROM ($definitions SELECT * FROM daily_mart)
