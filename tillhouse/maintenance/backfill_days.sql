WITH corrected AS (
    WITH raw_orders AS (FROM order_redelivery)
    FROM ($definitions FROM daily_mart)
)
SELECT * FROM corrected WHERE order_date BETWEEN DATE '2024-03-25' AND DATE '2024-04-01'
UNION ALL
SELECT * FROM daily_mart WHERE order_date NOT BETWEEN DATE '2024-03-25' AND DATE '2024-04-01'
