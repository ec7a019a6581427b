"""Strict date and timestamp parsing, and UTC date arithmetic independent of session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. Casts alone also accept padding, short fields and year 0.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def real_date(column: str) -> Column:
    """Parse a string column strictly as a yyyy-MM-dd date; null if invalid."""
    return F.expr(real_date_sql(column))


def real_date_sql(column: str) -> str:
    """Return `real_date` as a SQL expression, for use in rule conditions."""
    return f"if({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS date), NULL)"


def real_time(column: str) -> Column:
    """Parse a string column strictly as a yyyy-MM-dd HH:mm:ss UTC timestamp; null if invalid."""
    # timestamp_ntz converts to epoch seconds as UTC, and parses faster than a zoned timestamp.
    utc_expr = (
        f"timestamp_seconds(to_unix_timestamp(try_cast({column} AS timestamp_ntz)))"
    )
    return F.expr(f"if({column} RLIKE r'{_TIMESTAMP_PATTERN}', {utc_expr}, NULL)")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC, the inverse of `real_time`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.unix_seconds(timestamp) * F.expr("INTERVAL 1 SECOND")).cast(
        "string"
    )


def time_bucket(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the UTC start-of-day timestamp for a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def month_key(day: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def month_index(day: ColumnOrName) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
