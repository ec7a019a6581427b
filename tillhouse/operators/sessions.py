"""Gap-based sessionization that scales to customers with any number of events.

Events are pre-aggregated into time buckets too short to contain a session gap. Only the buckets
are sorted per customer, and their count is bounded by the time range rather than by event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import MINUTE, seconds_between, time_bucket

SESSION_GAP_SECONDS = 30 * MINUTE


def session_bucket(gap_seconds: int) -> Column:
    """Return a time bucket within which a customer's events always belong to the same session."""
    return time_bucket("event_time", max(gap_seconds, 1)).alias("slot")


def activity_spans(
    events: DataFrame, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Compute first and last event times, plus any extra aggregates, per customer and bucket."""
    return events.groupBy("customer_id", session_bucket(gap_seconds)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        *aggregates,
    )


def assign_session_numbers(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add `session_number`, shared by spans that overlap or are at most `gap_seconds` apart."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(max_previous_end, "session_start") > gap_seconds, F.lit(True)
    )
    session_number = F.count_if("opens").over(customer_window).cast("int")
    return (
        spans.withColumn("opens", is_new_session)
        .withColumn("session_number", session_number)
        .drop("opens")
    )
