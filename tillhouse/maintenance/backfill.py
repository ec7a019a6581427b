"""Backfill a date range from a corrected export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_range
from tillhouse.maintenance.revisions import refresh_marts
from tillhouse.plans import gold, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import DAILY_SALES, ORDER_QUARANTINE, SALES
from tillhouse.storage.updates import staged_update


def backfill(
    lake: Lake,
    first_day: date,
    last_day: date,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> None:
    """Overwrite every day in the range from `orders`. Days with no orders end up empty."""
    days = [day.isoformat() for day in date_range(first_day, last_day)]
    with staged_update(lake) as update:
        orders = lake.without_erased(orders.filter(F.col("order_date").isin(days)))
        inputs = (orders, customers, products)
        sales = update.replace(SALES, silver.build_sales(*inputs), days)
        refresh_marts(
            update, days, sales, touched=lake.read(SALES, days).unionByName(sales)
        )
        if lake.exists(ORDER_QUARANTINE):
            silver.requarantine_days(update, silver.get_invalid_orders(*inputs), days)


def backfill_days(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 3, 25),
    last_day: date = date(2024, 4, 1),
) -> DataFrame:
    """Build silver and the daily mart, backfill from redelivered orders, and return the mart."""
    exports = Exports(spark, source_dir)
    lake = gold.create_lake_with_marts(exports, DAILY_SALES)
    dimensions = exports.read_all("customers", "products")
    backfill(lake, first_day, last_day, exports.read("order_redelivery"), **dimensions)
    return lake.read(DAILY_SALES)
