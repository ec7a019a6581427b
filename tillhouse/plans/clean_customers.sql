SELECT customer_id, customer_name, region, registration_day AS registration_date
FROM accepted_customers
