"""Event log retention: roll up old events into daily counts and delete the raw rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.plans import bronze
from tillhouse.quality.checks import QualityError
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import BRONZE, EXPIRED_EVENTS
from tillhouse.storage.updates import staged_update

log = logging.getLogger(__name__)

EVENTS = BRONZE["events"]


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Count events (including duplicates) and distinct customers by UTC day, product and type."""
    day = utc_date("event_time").alias("event_date")
    return events.groupBy(day, "product_id", "event_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("customer_id").alias("customers"),
    )


def expire(lake: Lake, cutoff: date) -> None:
    """Replace bronze events before the cutoff with validated counts. Later days are unchanged.

    A day's counts are final because distinct customer counts are not additive. If an expired day
    is reloaded into bronze, it is dropped again without being recounted.
    """
    with staged_update(lake) as update:
        expiring_days = {
            day for day in lake.partitions(EVENTS) if day < cutoff.isoformat()
        }
        reloaded_days = expiring_days & set(lake.partitions(EXPIRED_EVENTS))
        if reloaded_days:
            log.warning(
                "days that had already expired were loaded again: %s",
                sorted(reloaded_days),
            )
        if expiring_days - reloaded_days:
            events = lake.read(EVENTS, expiring_days - reloaded_days)
            update.append(EXPIRED_EVENTS, daily_event_counts(events))
            _validate_event_counts(events, update.staged(EXPIRED_EVENTS))
        update.replace(EVENTS, lake.read(EVENTS, []), expiring_days)


def event_history(lake: Lake) -> DataFrame:
    """Return daily event counts for all days, with an `expired` flag on rolled-up days."""
    live_days = set(lake.partitions(EVENTS)) - set(lake.partitions(EXPIRED_EVENTS))
    live = daily_event_counts(lake.read(EVENTS, live_days)).withColumn(
        "expired", F.lit(False)
    )
    return live.unionByName(
        lake.read_or_empty(EXPIRED_EVENTS).withColumn("expired", F.lit(True))
    )


def event_retention(
    spark: SparkSession,
    source_dir: str,
    cutoffs: tuple[date, ...] = (date(2024, 1, 1), date(2024, 2, 1)),
) -> DataFrame:
    """Write the event log, apply each retention cutoff in order, and return the full history."""
    lake = Lake.scratch(spark)
    lake.overwrite(
        EVENTS,
        bronze.get_accepted_rows("events", Exports(spark, source_dir).read("events")),
    )
    for cutoff in cutoffs:
        expire(lake, cutoff)
    return event_history(lake)


def _validate_event_counts(events: DataFrame, counts: DataFrame) -> None:
    removed = events.select(utc_date("event_time"), F.lit(-1))
    by_day = (
        counts.select("event_date", "event_count").union(removed).groupBy("event_date")
    )
    if (
        mismatch := by_day.agg(F.sum("event_count").alias("surplus"))
        .filter("surplus != 0")
        .first()
    ):
        raise QualityError(
            f"the counts of {mismatch.event_date} are off by {mismatch.surplus}"
        )
