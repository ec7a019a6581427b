"""Derive clickstream events from orders for periods with no tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.functions.dates import MINUTE, add_seconds, real_date, utc_midnight
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import CART, EVENTS, PAID, PURCHASE, VIEW

# (event type, id offset, minutes before the order), where event_id = 3 * order_id - offset.
_FUNNEL_STEPS = ((VIEW, 2, 8), (CART, 1, 4), (PURCHASE, 0, 0))


def derive_events(orders: DataFrame) -> DataFrame:
    """Generate view and add-to-cart events for each dated order row, plus a purchase if paid.

    Orders are treated as placed at midnight UTC, so the first two events fall on the previous day.
    """
    dated_df = with_columns_no_pushdown(
        orders, placed_at=utc_midnight(real_date("order_date"))
    )
    dated_df = dated_df.filter(F.isnotnull("order_id") & F.isnotnull("placed_at"))
    # Compute 3n - k as 2n + (n - k) to avoid intermediate overflow when the final id fits.
    doubled_id = F.try_multiply("order_id", F.lit(2))
    event_structs = [
        F.struct(
            F.try_add(doubled_id, F.try_subtract("order_id", F.lit(id_offset))).alias(
                "event_id"
            ),
            add_seconds("placed_at", -minutes_before * MINUTE).alias("event_time"),
            F.lit(event_type).alias("event_type"),
        )
        for event_type, id_offset, minutes_before in _FUNNEL_STEPS
    ]
    events_df = dated_df.select(
        "customer_id", "product_id", "status", F.inline(F.array(*event_structs))
    )
    should_emit = (F.col("event_type") != PURCHASE) | (F.col("status") == PAID)
    return events_df.filter(should_emit).select(*EVENTS)


def order_event_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw orders export and derive events from it."""
    return derive_events(Exports(spark, source_dir).read("orders"))
