"""Schemas and partition specs for all lake tables."""

from __future__ import annotations

from tillhouse.functions.columns import Columns
from tillhouse.functions.dates import DAY
from tillhouse.functions.money import MONEY
from tillhouse.sources.schemas import (
    CDC_COLUMNS,
    CUSTOMERS,
    EVENTS,
    EXPORT_SCHEMAS,
    ORDERS,
    PRODUCTS,
)
from tillhouse.storage.table import REVISION_PARTITION_SPEC, PartitionSpec, Table

TABLES: dict[str, Table] = {}  # Keyed by table directory.


def _register_table(
    layer: str,
    name: str,
    columns: Columns,
    partition_spec: PartitionSpec | None = None,
    revised_by: str | None = None,
) -> Table:
    table = Table(
        layer,
        name,
        columns,
        REVISION_PARTITION_SPEC if revised_by else partition_spec,
        revised_by,
    )
    TABLES[table.folder] = table
    return table


def _utc_day(timestamp_col: str) -> str:
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / {DAY}) AS int))"


def _partition_by_utc_day(
    timestamp_col: str, stays_small: bool = False
) -> PartitionSpec:
    return PartitionSpec("day", "date", _utc_day(timestamp_col), stays_small)


def _partition_by_week(raw_date_col: str) -> PartitionSpec:
    """Partition unvalidated rows by week start (Monday). Unparseable dates share one partition."""
    week_start = f"CAST(trunc(try_cast({raw_date_col} AS date), 'WEEK') AS string)"
    return PartitionSpec("week", "string", f"coalesce({week_start}, 'undated')")


# Sessions are partitioned by end date. Sessions longer than a day could have started on any earlier
# date, so they share a dedicated partition.
LONG_SESSIONS_PARTITION = "long"
_BY_SESSION_END = PartitionSpec(
    "day",
    "string",
    f"if(unix_seconds(session_end) - unix_seconds(session_start) > {DAY}, "
    f"'{LONG_SESSIONS_PARTITION}', CAST({_utc_day('session_end')} AS string))",
)
_BY_ORDER_DATE = PartitionSpec("order_date", "date")
_SUMMARY_BY_ORDER_DATE = PartitionSpec("order_date", "date", stays_small=True)
_BY_ORDER_WEEK = _partition_by_week("order_date")
_REASON_COLUMNS = {"reasons": "string"}
_TYPED_EVENTS = EVENTS | {"event_time": "timestamp"}

# Mirror: unvalidated replicas of the shop's source tables, kept in sync through CDC.

MIRROR_CUSTOMERS = _register_table(
    "mirror", "customers", CUSTOMERS, revised_by="customer_id"
)
MIRROR_PRODUCTS = _register_table("mirror", "products", PRODUCTS)
MIRROR_ORDERS = _register_table(
    "mirror", "orders", ORDERS | {"change_id": "bigint"}, _BY_ORDER_WEEK
)
MIRROR_EVENTS = _register_table(
    "mirror", "events", EVENTS, _partition_by_week("event_time")
)
LIVE_CUSTOMERS = _register_table(
    "mirror", "live_customers", CUSTOMERS | CDC_COLUMNS, revised_by="customer_id"
)

# Bronze: rows that passed ingestion validation. Quarantine: rejected rows, with the reasons.

BRONZE = {
    "customers": _register_table("bronze", "customers", CUSTOMERS),
    "products": _register_table("bronze", "products", PRODUCTS),
    "orders": _register_table("bronze", "orders", ORDERS),
    "events": _register_table(
        "bronze", "events", _TYPED_EVENTS, _partition_by_utc_day("event_time")
    ),
}
REJECTED = {
    name: _register_table("quarantine", name, EXPORT_SCHEMAS[name] | _REASON_COLUMNS)
    for name in BRONZE
}
LIVE_EVENTS = _register_table(
    "bronze", "live_events", _TYPED_EVENTS, _partition_by_utc_day("event_time")
)
REJECTED_LIVE_EVENTS = _register_table(
    "quarantine", "live_events", EVENTS | _REASON_COLUMNS
)
DELIVERED_ORDERS = _register_table(
    "bronze", "delivered_orders", ORDERS | {"channel": "string", "delivery": "string"}
)
ORDER_QUARANTINE = _register_table(
    "quarantine", "silver_orders", ORDERS | _REASON_COLUMNS, _BY_ORDER_WEEK
)

# Silver: typed and enriched records.

SALES = _register_table(
    "silver",
    "orders_enriched",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "order_date": "date",
        "quantity": "int",
        "status": "string",
        "total_amount": MONEY,
        "customer_name": "string",
        "region": "string",
        "registration_date": "date",
        "product_name": "string",
        "category": "string",
        "base_price": MONEY,
    },
    _BY_ORDER_DATE,
)
_VALIDITY_COLUMNS = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
CUSTOMER_HISTORY = _register_table(
    "silver",
    "customer_history",
    {"customer_id": "bigint", "version": "int"} | CUSTOMERS | _VALIDITY_COLUMNS,
)
PRODUCT_HISTORY = _register_table(
    "silver",
    "product_history",
    {"product_id": "bigint", "version": "int"} | PRODUCTS | _VALIDITY_COLUMNS,
)

# Gold: marts and summaries.

DAILY_SALES = _register_table(
    "gold",
    "daily_sales",
    {
        "order_date": "date",
        "region": "string",
        "category": "string",
        "orders_count": "bigint",
        "active_customers": "bigint",
        "items_sold": "bigint",
        "gmv": MONEY,
        "avg_order_value": MONEY,
    },
    _SUMMARY_BY_ORDER_DATE,
)
CUSTOMER_SEGMENTS = _register_table(
    "gold",
    "customer_segments",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "region": "string",
        "orders_count": "bigint",
        "total_spent": MONEY,
        "avg_order_value": MONEY,
        "segment": "string",
    },
    revised_by="customer_id",
)
PRODUCT_PERFORMANCE = _register_table(
    "gold",
    "product_performance",
    {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "orders_count": "bigint",
        "items_sold": "bigint",
        "revenue": MONEY,
        "buyers": "bigint",
    },
)
SEGMENT_CHANGES = _register_table(
    "gold",
    "customer_segment_changes",
    {
        "customer_id": "bigint",
        "action": "string",
        "old_orders_count": "bigint",
        "new_orders_count": "bigint",
        "old_total_spent": MONEY,
        "new_total_spent": MONEY,
        "old_segment": "string",
        "new_segment": "string",
    },
)
PRODUCT_RESTATEMENTS = _register_table(
    "gold",
    "product_restatements",
    {
        "product_id": "bigint",
        "action": "string",
        "old_category": "string",
        "new_category": "string",
        "revenue": MONEY,
    },
)
CUSTOMER_ACTIVITY = _register_table(
    "gold",
    "customer_activity",
    {
        "customer_id": "bigint",
        "orders_count": "bigint",
        "total_spent": MONEY,
        "first_order_date": "date",
        "last_order_date": "date",
        "top_category": "string",
        "views": "bigint",
        "carts": "bigint",
        "active_days": "bigint",
        "last_event_time": "timestamp",
    },
)
DAILY_BUYER_SKETCHES = _register_table(
    "gold",
    "daily_buyer_sketches",
    {
        "order_date": "date",
        "region": "string",
        "category": "string",
        "buyers": "binary",
        "sale_rows": "bigint",
    },
)
CATEGORY_BUYER_SKETCHES = _register_table(
    "gold", "category_buyer_sketches", {"category": "string", "buyers": "binary"}
)
EVENT_WINDOWS = _register_table(
    "gold",
    "event_windows",
    {
        "window_start": "timestamp",
        "window_end": "timestamp",
        "category": "string",
        "views": "bigint",
        "carts": "bigint",
        "purchases": "bigint",
    },
    _partition_by_utc_day("window_start", stays_small=True),
)
LIVE_SESSIONS = _register_table(
    "gold",
    "live_sessions",
    {
        "customer_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "converted": "boolean",
    },
    _BY_SESSION_END,
)
CART_MATCHES = _register_table(
    "gold",
    "cart_matches",
    {
        "event_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "purchase_time": "timestamp",
        "cart_event_id": "bigint",
        "seconds_to_purchase": "bigint",
    },
    _partition_by_utc_day("purchase_time"),
)
EXPIRED_EVENTS = _register_table(
    "gold",
    "expired_events",
    {
        "event_date": "date",
        "product_id": "bigint",
        "event_type": "string",
        "event_count": "bigint",
        "customers": "bigint",
    },
    PartitionSpec("event_date", "date"),
)
RECOMMENDATIONS = _register_table(
    "gold",
    "product_recommendations",
    {
        "customer_id": "bigint",
        "position": "int",
        "product_id": "bigint",
        "score": "double",
    },
)
GMV_FORECAST = _register_table(
    "gold",
    "gmv_forecast",
    {
        "category": "string",
        "order_date": "date",
        "actual_gmv": MONEY,
        "forecast_gmv": "double",
    },
)

# Audit: data quality results, and erased accounts that must never be re-ingested.

ERASED_ACCOUNTS = _register_table("audit", "erased_accounts", {"account_id": "bigint"})
GATE_REPORT_COLUMNS = {
    "position": "int",
    "dataset": "string",
    "rule": "string",
    "column_name": "string",
    "violations": "bigint",
    "message": "string",
    "stops_run": "boolean",
}
GATE_REPORTS = {
    stage: _register_table("audit", f"{stage}_gate", GATE_REPORT_COLUMNS)
    for stage in ("bronze", "silver", "gold")
}
SCHEMA_DIFFERENCES = _register_table(
    "audit",
    "schema_differences",
    {
        "delivery": "string",
        "column_name": "string",
        "difference": "string",
        "declared": "string",
        "delivered": "string",
    },
)
