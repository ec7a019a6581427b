WITH viewed AS (
    SELECT customer_id, product_id, event_time::DATE AS day, count(*) AS views
    FROM valid_events
    WHERE event_type = 'view' AND product_id IS NOT NULL
    GROUP BY ALL
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM sales),
paired AS (
    SELECT
        s.product_id AS sold, v.product_id AS seen, total_amount,
        total_amount::DOUBLE * views / sum(views) OVER (PARTITION BY line) AS share
    FROM numbered AS s
    LEFT JOIN viewed AS v ON v.customer_id = s.customer_id AND order_date - day BETWEEN 0 AND 6
),
credits AS (
    SELECT product_id, views FROM viewed
    UNION ALL BY NAME
    SELECT sold AS product_id, if(seen IS NULL, total_amount, NULL) AS unshared FROM paired
    UNION ALL BY NAME
    SELECT seen AS product_id, share, seen = sold AS is_own FROM paired WHERE seen IS NOT NULL
)
SELECT
    product_id, coalesce(sum(views), 0)::BIGINT AS views,
    coalesce(sum(share) FILTER (is_own), 0) AS direct_revenue,
    coalesce(sum(share) FILTER (NOT is_own), 0) AS assisted_revenue,
    coalesce(sum(unshared), 0)::DECIMAL(18, 2) AS unattributed_revenue
FROM credits
GROUP BY product_id
