"""Reconcile raw orders against the lake layers, and sales against purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, with_columns_no_pushdown, union_all
from tillhouse.functions.dates import real_date, utc_date
from tillhouse.functions.money import money_sum_or_zero, to_cents
from tillhouse.plans import bronze, gold, silver
from tillhouse.quality.checks import QualityError
from tillhouse.quality.rules import any_violation, is_nonpositive, row_violations
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import PAID, PURCHASE
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import DAILY_SALES, SALES
from tillhouse.storage.scratch import materialize


def build_order_ledger(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return daily raw order row counts by pipeline outcome, with the GMV expected in gold."""
    parsed = with_columns_no_pushdown(
        silver.with_match_flags(orders, customers, products),
        day=real_date("order_date"),
        amount=to_cents("total_amount"),
    )
    outcomes = {
        "bronze_rejected": any_violation(row_violations(bronze.RULES, "orders")),
        "not_paid": f"status != '{PAID}'",
        "unmatched": any_violation(silver.reference_violations()),
        "silver_rejected": f"day IS NULL OR {is_nonpositive('amount')}",
        "silver_rows": "true",
    }
    first_match = F.coalesce(
        *(F.when(F.expr(cond), name) for name, cond in outcomes.items())
    )
    labeled = parsed.select(
        F.col("day").alias("order_date"), "amount", first_match.alias("fate")
    )
    return labeled.groupBy("order_date").agg(
        F.count("*").alias("raw_rows"),
        *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
        money_sum_or_zero(
            F.when(F.col("fate") == "silver_rows", F.col("amount"))
        ).alias("gmv"),
    )


def reconcile(
    lake: Lake, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the raw order ledger, raising `QualityError` if silver or gold differs on any day.

    Orders from erased accounts are excluded from the expected totals.
    """
    ledger = materialize(
        build_order_ledger(lake.without_erased(orders), customers, products)
    )
    metrics = ("silver_rows", "silver_money", "gold_money")
    entries = [
        ledger.selectExpr("order_date", "-silver_rows", "-gmv", "-gmv"),
        lake.read(SALES).selectExpr("order_date", "1", "total_amount", "0"),
        lake.read(DAILY_SALES).selectExpr("order_date", "0", "0", "gmv"),
    ]
    by_day = union_all(df.toDF("order_date", *metrics) for df in entries).groupBy(
        "order_date"
    )
    differences = by_day.agg(*(F.sum(name).alias(name) for name in metrics))
    mismatches = differences.filter(any_of(F.col(name) != 0 for name in metrics))
    if first := mismatches.orderBy("order_date").first():
        details = ", ".join(
            f"{name} off by {first[name]}" for name in metrics if first[name]
        )
        raise QualityError(f"{first.order_date} does not add up: {details}")
    return ledger


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver and the daily mart, then reconcile all raw order rows against them."""
    exports = Exports(spark, source_dir)
    return reconcile(
        gold.create_lake_with_marts(exports, DAILY_SALES),
        **exports.read_all(*silver.INPUTS),
    )


def find_tracking_mismatches(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Find mismatches between paid order and purchase event counts by day, customer and product."""
    grain = ["activity_date", "customer_id", "product_id"]
    purchases = events.filter(
        (F.col("event_type") == PURCHASE) & F.isnotnull("product_id")
    )
    order_rows = sales.select("order_date", *grain[1:], "order_id", F.lit(False))
    event_rows = purchases.select(
        utc_date("event_time"), *grain[1:], "event_id", F.lit(True)
    )
    records = order_rows.union(event_rows).toDF(*grain, "id", "tracked").distinct()
    counts = records.groupBy(grain).agg(
        F.count_if(~F.col("tracked")).alias("orders_count"),
        F.count_if("tracked").alias("purchase_events"),
    )
    order_count = F.col("orders_count")
    event_count = F.col("purchase_events")
    finding = F.when(event_count == 0, "untracked").when(order_count == 0, "no_sale")
    mismatches = counts.filter(order_count != event_count)
    return mismatches.withColumn("finding", finding.otherwise("count_differs"))


def purchase_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile paid orders against tracked purchase events."""
    exports = Exports(spark, source_dir)
    events = bronze.get_accepted_rows("events", exports.read("events"))
    return find_tracking_mismatches(silver.build_sales_from_exports(exports), events)
