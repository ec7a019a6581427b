WITH compared AS (
    SELECT
        order_id, product_id, quantity, amount AS charged,
        CASE WHEN quantity = 0 AND isfinite(base_price) THEN 0 ELSE try(
            (base_price::VARCHAR::DECIMAL(38, 18) * quantity::DECIMAL(38, 0))::DECIMAL(18, 2)
        ) END AS expected
    FROM typed_orders
    JOIN raw_products USING (product_id)
)
SELECT *, TRY_CAST(charged::DECIMAL(38, 2) - expected AS DECIMAL(18, 2)) AS difference
FROM compared
WHERE difference <> 0
