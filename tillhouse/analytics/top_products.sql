WITH totals AS (
    SELECT
        strftime(order_date, '%Y%m')::INTEGER AS month_key, region, category, product_id,
        coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS items_sold
    FROM sales
    GROUP BY ALL
)
SELECT
    month_key, region, category,
    (row_number() OVER (peers ORDER BY revenue DESC, product_id))::INTEGER AS position,
    product_id, revenue, items_sold,
    revenue::DOUBLE / nullif(sum(revenue) OVER peers, 0)::DOUBLE AS revenue_share
FROM totals
WINDOW peers AS (PARTITION BY month_key, region, category)
QUALIFY position <= 10
