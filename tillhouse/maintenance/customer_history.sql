WITH deciding AS (
    SELECT DISTINCT ON (customer_id, changed_at) * FROM customer_changes ORDER BY change_id DESC
),
steps AS (
    SELECT
        customer_id, changed_at AS valid_from,
        CASE WHEN change_type IS DISTINCT FROM 'delete'
            THEN struct_pack(customer_name, region, registration_date) END AS state
    FROM (FROM deciding UNION ALL BY NAME FROM raw_customers)
),
turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    customer_id, (count(state) OVER in_order)::INTEGER AS version, state.*, valid_from,
    lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
QUALIFY state IS NOT NULL
