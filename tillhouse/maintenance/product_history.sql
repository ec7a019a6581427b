WITH deciding AS (
    SELECT DISTINCT ON (product_id, changed_at) * FROM product_changes ORDER BY change_id DESC
),
steps AS (
    SELECT
        product_id, changed_at AS valid_from,
        CASE WHEN change_type IS DISTINCT FROM 'delete'
            THEN struct_pack(product_name, category, base_price) END AS state
    FROM (FROM deciding UNION ALL BY NAME FROM raw_products)
),
turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    product_id, (count(state) OVER in_order)::INTEGER AS version, state.*, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
