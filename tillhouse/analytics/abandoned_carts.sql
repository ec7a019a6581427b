SELECT
    cart.event_id, cart.customer_id, cart.product_id, cart.event_time AS cart_time,
    price AS base_price, purchase.event_time AS next_purchase_time
FROM valid_events AS cart
ASOF LEFT JOIN (FROM valid_events WHERE event_type = 'purchase') AS purchase
    ON purchase.customer_id = cart.customer_id AND purchase.product_id = cart.product_id
    AND purchase.event_time >= cart.event_time
LEFT JOIN typed_products ON typed_products.product_id = cart.product_id
WHERE cart.event_type = 'add_to_cart' AND cart.product_id IS NOT NULL
    AND (purchase.event_time <= cart.event_time + INTERVAL 24 HOUR) IS NOT TRUE
    AND cart.event_time + INTERVAL 24 HOUR <= (SELECT max(event_time) FROM valid_events)
