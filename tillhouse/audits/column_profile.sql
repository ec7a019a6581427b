WITH cells AS (
    SELECT 'customers' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL SELECT 'events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
),
frequencies AS (
    SELECT
        dataset, column_name,
        regexp_matches(column_name, '_id|quantity|total_amount|base_price') AS is_number,
        CASE WHEN is_number AND cell IN ('-0.0', '-nan') THEN cell[2:] ELSE cell END AS content,
        count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    dataset, column_name, sum(n)::BIGINT AS row_count,
    sum(if(content IS NULL, n, 0))::BIGINT AS null_count,
    sum(if(if(is_number, content = 'nan', trim(content, ' ') = ''), n, 0))::BIGINT AS blank_count,
    count(content) AS distinct_count,
    max(if(content IS NULL, 0, n)) AS top_count,
    max(if(is_number, NULL, length(content)))::INTEGER AS max_length
FROM frequencies
GROUP BY dataset, column_name
