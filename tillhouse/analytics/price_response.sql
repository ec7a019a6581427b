WITH calendar AS (
    SELECT product_id, DATE '2023-12-01' + unnest(range(122))::INTEGER AS day
    FROM (SELECT DISTINCT product_id FROM sales)
),
priced AS (
    SELECT DISTINCT ON (product_id, day)
        product_id, day,
        CASE WHEN change_type IS DISTINCT FROM 'delete'
            THEN TRY_CAST(base_price::VARCHAR AS DECIMAL(18, 2)) END AS price
    FROM calendar
    JOIN (FROM product_changes UNION ALL BY NAME FROM raw_products) USING (product_id)
    WHERE (changed_at::DATE > day) IS NOT TRUE
    ORDER BY changed_at DESC NULLS LAST, change_id DESC
),
numbered AS (
    SELECT *, day - row_number() OVER (PARTITION BY product_id, price ORDER BY day)::INTEGER AS run
    FROM priced
    WHERE price > 0
),
runs AS (
    SELECT
        product_id, min(day) AS first_day, max(day) AS last_day, price,
        coalesce(sum(quantity), 0)::BIGINT AS items_sold,
        coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
        items_sold / count(DISTINCT day) AS items_per_day
    FROM numbered
    LEFT JOIN (SELECT *, order_date AS day FROM sales) USING (product_id, day)
    GROUP BY product_id, price, run
)
SELECT
    *,
    price::DOUBLE / lag(price) OVER own AS price_ratio,
    items_per_day / nullif(lag(items_per_day) OVER own, 0) AS demand_ratio
FROM runs
WINDOW own AS (PARTITION BY product_id ORDER BY first_day)
