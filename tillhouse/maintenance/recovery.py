"""Reprocess order rows quarantined because their customer or product was missing or invalid."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.maintenance.revisions import refresh_marts
from tillhouse.operators.changes import apply_changes
from tillhouse.plans import silver
from tillhouse.quality.rules import any_violation
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDERS, PAID
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import ORDER_QUARANTINE, SALES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.updates import StagedUpdate, staged_update


def is_recoverable() -> Column:
    """Match quarantined rows that are paid and valid apart from their customer or product."""
    return F.col("status").eqNullSafe(PAID) & ~F.expr(
        any_violation(silver.order_violations())
    )


def retry_parked(lake: Lake, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Move quarantined rows that are now valid into silver and existing marts, and return them.

    They are removed from quarantine in the same update, so retrying is idempotent.
    """
    with staged_update(lake) as update:
        recoverable = lake.read(ORDER_QUARANTINE).filter(is_recoverable())
        recovered = materialize(silver.build_sales(recoverable, customers, products))
        if days := SALES.partitions_of(recovered):
            day_sales = lake.read(SALES, days).unionByName(recovered)
            tasks = [
                partial(update.append, SALES, recovered),
                partial(_revalidate_quarantine, update, recovered, customers, products),
                partial(refresh_marts, update, days, day_sales, recovered),
            ]
            run_concurrently(lake.spark, tasks)
    return recovered


def orphan_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver, retry quarantined rows with updated dimensions, and return those recovered."""
    exports = Exports(spark, source_dir)
    lake = Lake.scratch(spark)
    inputs = exports.read_all(*silver.INPUTS)
    silver.load(lake, **inputs)
    customers = apply_changes(
        inputs["customers"], exports.read("customer_changes"), "customer_id"
    )
    products = apply_changes(
        inputs["products"], exports.read("product_changes"), "product_id"
    )
    recovered = retry_parked(lake, customers, products)
    return recovered.select(*ORDERS, "region", "category").drop("status")


def _revalidate_quarantine(
    update: StagedUpdate,
    recovered: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> None:
    """Stage a rewrite of the affected quarantine partitions, keeping only still-invalid rows."""
    weeks = ORDER_QUARANTINE.partitions_of(recovered)
    stored = update.lake.read(ORDER_QUARANTINE, weeks)
    still_invalid = silver.get_invalid_orders(
        stored.filter(is_recoverable()), customers, products
    )
    update.replace(
        ORDER_QUARANTINE,
        stored.filter(~is_recoverable()).unionByName(still_invalid),
        weeks,
    )
