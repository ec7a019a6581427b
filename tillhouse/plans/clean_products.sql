SELECT product_id, product_name, category, price AS base_price FROM accepted_products
