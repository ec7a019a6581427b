WITH labels (column_name, label) AS (
    SELECT 'region', region FROM raw_customers
    UNION ALL SELECT 'category', category FROM raw_products
    UNION ALL SELECT 'status', status FROM raw_orders
    UNION ALL SELECT 'event_type', event_type FROM raw_events
)
SELECT
    column_name, label, count(*) AS row_count,
    first_value(label) OVER (
        PARTITION BY column_name, lower(nfc_normalize(trim(label, ' ')))
        ORDER BY count(*) DESC, label
    ) AS usual_label,
    label <> usual_label AS is_variant
FROM labels
WHERE label IS NOT NULL
GROUP BY column_name, label
