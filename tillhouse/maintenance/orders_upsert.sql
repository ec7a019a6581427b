WITH $changed_exports
SELECT * FROM changed_orders
