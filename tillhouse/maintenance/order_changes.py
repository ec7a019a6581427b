"""Apply the change log of late-arriving, corrected and deleted order rows.

The latest change for an (order, product) key replaces all rows with that key, so applying a log is
idempotent. A log is assumed to be newer than the stored data and must have each key's latest change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.maintenance.revisions import MART_KEYS, refresh_marts
from tillhouse.operators.changes import is_delete, latest_changes
from tillhouse.operators.lookup import filter_to_key_range
from tillhouse.plans import gold, silver
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDER_KEY
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    MIRROR_ORDERS,
    ORDER_QUARANTINE,
    SALES,
    SEGMENT_CHANGES,
)
from tillhouse.storage.table import Table
from tillhouse.storage.updates import StagedUpdate, staged_update


def mirror_orders(lake: Lake, orders: DataFrame) -> None:
    """Initialise the orders mirror table from a full export."""
    lake.overwrite(MIRROR_ORDERS, orders.withColumn("change_id", F.lit(None)))


def get_upserts(lake: Lake, latest: DataFrame) -> DataFrame:
    """Return the inserts and updates from the latest changes, excluding erased accounts."""
    return lake.without_erased(latest.filter(~is_delete()))


def merge_orders(lake: Lake, changes: DataFrame) -> None:
    """Merge changes into the orders mirror, rewriting only the affected weekly partitions."""
    with staged_update(lake) as update:
        latest = update.keep(latest_changes(changes, *ORDER_KEY))
        stage_replace_by_key(update, MIRROR_ORDERS, latest, get_upserts(lake, latest))


def apply_order_changes(
    lake: Lake, changes: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Apply changes to silver and existing marts, covering each row's old and new order date."""
    with staged_update(lake) as update:
        latest = update.keep(latest_changes(changes, *ORDER_KEY))
        inputs = (get_upserts(lake, latest), customers, products)
        stored = lake.read(SALES)
        new_sales = update.keep(silver.build_sales(*inputs))
        affected_keys = update.keep(
            _get_superseded_rows(stored, latest)
            .unionByName(new_sales)
            .select(MART_KEYS)
        )

        days = SALES.partitions_of(affected_keys)
        retained = lake.read(SALES, days).join(latest, ORDER_KEY, "left_anti")
        day_sales = update.replace(SALES, new_sales.unionByName(retained), days)
        refresh_marts(update, days, day_sales, affected_keys)
        if lake.exists(ORDER_QUARANTINE):
            stage_replace_by_key(
                update, ORDER_QUARANTINE, latest, silver.get_invalid_orders(*inputs)
            )


def orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mirror the raw orders, merge the change log into them, and return the full table."""
    exports = Exports(spark, source_dir)
    lake = Lake.scratch(spark)
    mirror_orders(lake, exports.read("orders"))
    merge_orders(lake, exports.read("order_changes"))
    return lake.read(MIRROR_ORDERS)


def daily_sales_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver and the daily mart, apply order changes, and return the updated mart."""
    exports = Exports(spark, source_dir)
    lake = gold.create_lake_with_marts(exports, DAILY_SALES)
    apply_order_changes(
        lake, exports.read("order_changes"), **exports.read_all("customers", "products")
    )
    return lake.read(DAILY_SALES)


def customer_segments_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver and the customer mart, apply order changes, and return the changed customers."""
    exports = Exports(spark, source_dir)
    lake = gold.create_lake_with_marts(exports, CUSTOMER_SEGMENTS)
    apply_order_changes(
        lake, exports.read("order_changes"), **exports.read_all("customers", "products")
    )
    return lake.read(SEGMENT_CHANGES)


def stage_replace_by_key(
    update: StagedUpdate, table: Table, latest: DataFrame, upserts: DataFrame
) -> None:
    """Stage `upserts` to replace all rows whose key is in `latest`, across all partitions."""
    lake = update.lake
    upserts = upserts.select(*table.columns)
    weeks = table.partitions_of(
        _get_superseded_rows(lake.read(table), latest).unionByName(upserts)
    )
    retained = lake.read(table, weeks).join(latest, ORDER_KEY, "left_anti")
    update.replace(table, retained.unionByName(upserts), weeks)


def _get_superseded_rows(stored: DataFrame, latest: DataFrame) -> DataFrame:
    return filter_to_key_range(stored, latest, "order_id").join(
        latest, ORDER_KEY, "left_semi"
    )
