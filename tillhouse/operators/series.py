"""Gap-filled daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_or_zero


def daily_gmv(
    sales: DataFrame, keys: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Return zero-filled daily `gmv` for each key in `sales`, even if it has no sales in the range.

    Each date with sales is exploded to fill the adjacent gaps, which avoids a calendar join.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} holds no day")
    start, end = F.lit(start_date), F.lit(end_date)
    clamped_date = F.least(F.greatest("order_date", start), end)
    amount = F.when(F.col("order_date").between(start, end), F.col("total_amount"))
    daily_totals = sales.groupBy(*keys, clamped_date.alias("day")).agg(
        F.sum(amount).alias("amount")
    )

    date_window = Window.partitionBy(*keys).orderBy("day")
    date_range = F.sequence(
        F.when(F.lag("day").over(date_window).isNull(), start).otherwise(F.col("day")),
        F.coalesce(F.date_sub(F.lead("day").over(date_window), 1), end),
    )
    gap_filled = daily_totals.withColumn("covered", date_range).withColumn(
        "order_date", F.explode("covered")
    )
    gmv = money_or_zero(F.when(F.col("order_date") == F.col("day"), F.col("amount")))
    return gap_filled.select(*keys, "order_date", gmv.alias("gmv"))
