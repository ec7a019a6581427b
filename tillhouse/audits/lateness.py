"""Audit of late-arriving events, used to size batch lookback windows and streaming watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DAY, HOUR, MINUTE, seconds_between, utc_date
from tillhouse.operators.running import in_blocks, max_of, with_preceding
from tillhouse.plans.bronze import valid_events
from tillhouse.sources.exports import Exports

_LATENESS_THRESHOLDS = {"over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}


def compute_daily_lateness(events: DataFrame) -> DataFrame:
    """Summarize by day how far events lag the maximum event time seen before their arrival.

    Event IDs define arrival order. Ties are broken by ascending event time, so events that share
    an ID are never late relative to each other.
    """
    arrival_order = ["event_id", "event_time"]
    with_running_max = with_preceding(
        in_blocks(events.select(arrival_order), *arrival_order),
        {"newest": max_of("event_time")},
        order=arrival_order,
    )
    lateness = F.greatest(seconds_between("event_time", "newest"), F.lit(0))
    return with_running_max.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count("*").alias("event_count"),
        *(
            F.count_if(lateness > seconds).alias(name)
            for name, seconds in _LATENESS_THRESHOLDS.items()
        ),
        F.max(lateness).alias("max_lateness_seconds"),
    )


def event_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily lateness metrics for valid raw events."""
    return compute_daily_lateness(
        valid_events(Exports(spark, source_dir).read("events"))
    )
