SELECT *, rows_read - rows_written AS rows_rejected
FROM (
    VALUES
    ('customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM accepted_customers)),
    ('products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM accepted_products)),
    ('orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM accepted_orders)),
    ('events', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM accepted_events))
) AS counts (dataset, rows_read, rows_written)
