WITH $changed_exports
SELECT * FROM (
    WITH raw_orders AS (FROM changed_orders)
    FROM ($definitions FROM daily_mart)
)
