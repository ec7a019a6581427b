SELECT
    rank() OVER (ORDER BY order_date, gmv DESC NULLS LAST) AS position,
    * EXCLUDE (active_customers, items_sold)
FROM daily_mart
