"""Schemas of the shop's exports, and constants for order statuses, event types and change types."""

CUSTOMERS = {
    "customer_id": "bigint",
    "customer_name": "string",
    "region": "string",
    "registration_date": "string",
}
PRODUCTS = {
    "product_id": "bigint",
    "product_name": "string",
    "category": "string",
    "base_price": "double",
}
ORDERS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "order_date": "string",
    "quantity": "bigint",
    "total_amount": "double",
    "status": "string",
}
EVENTS = {
    "event_id": "bigint",
    "customer_id": "bigint",
    "event_time": "string",
    "event_type": "string",
    "product_id": "bigint",
}
CDC_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "change_type": "string",
}

EXPORT_SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "orders": ORDERS,
    "events": EVENTS,
    "order_redelivery": ORDERS,
    "order_changes": CDC_COLUMNS | ORDERS,
    "customer_changes": CDC_COLUMNS | CUSTOMERS,
    "product_changes": CDC_COLUMNS | PRODUCTS,
}

ORDER_KEY = ["order_id", "product_id"]

PAID = "paid"
CANCELLED = "cancelled"
REFUNDED = "refunded"
# Expected distribution of order statuses, in percent.
STATUS_MIX = {PAID: 88, CANCELLED: 8, REFUNDED: 4}

VIEW = "view"
CART = "add_to_cart"
PURCHASE = "purchase"
# Conversion funnel event types, keyed by the name of their count column.
FUNNEL_STEPS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}

DELETE = "delete"
