"""Silver to gold: the daily sales, customer and product marts."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, average_per_order
from tillhouse.plans import silver
from tillhouse.quality.checks import (
    QualityError,
    enforcing,
    run_quality_gate,
    read_gate_report,
)
from tillhouse.quality.rules import NoMoneyOverflow, NotEmpty, no_nulls, positive
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    PRODUCT_PERFORMANCE,
    SALES,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table
from tillhouse.storage.updates import staged_update

RULES = [
    NotEmpty(silver.DATASET),
    NotEmpty("daily_sales"),
    *no_nulls("daily_sales", "order_date", "region", "category"),
    *positive("daily_sales", "orders_count", "gmv"),
    NotEmpty("customer_segments"),
    *no_nulls("customer_segments", "customer_id", "segment"),
    NotEmpty("product_performance"),
    *no_nulls("product_performance", "product_id", "category"),
    *positive("product_performance", "revenue"),
]

DAILY_GRAIN = ["order_date", "region", "category"]
CUSTOMER_GRAIN = ["customer_id", "customer_name", "region"]


@dataclass(frozen=True)
class SegmentThresholds:
    """Inclusive lower bounds of the customer segments. Spend takes precedence over order count."""

    high_value_spend: int = 50000
    regular_orders: int = 3

    def segment(self, total_spent: Column, orders_count: Column) -> Column:
        by_orders = F.when(orders_count >= self.regular_orders, "regular")
        by_spend = F.when(total_spent >= self.high_value_spend, "high_value")
        return F.coalesce(by_spend, by_orders, F.lit("new_or_low_activity"))


def summarise(sales: DataFrame, *grain: str) -> DataFrame:
    """Aggregate the measures shared by all marts at the given grain. Spark prunes unused ones.

    Distinct counts shuffle on both the grouping key and the counted id, which mitigates skew.
    """
    totals = sales.groupBy(*grain).agg(
        F.count_distinct("order_id").alias("orders_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("items_sold"),
        money_sum("total_amount").alias("amount"),
    )
    return totals.withColumn(
        "avg_order_value", average_per_order("amount", "orders_count")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Aggregate orders, active customers, items sold and GMV by day, region and category."""
    totals = summarise(sales, *DAILY_GRAIN)
    return totals.withColumnsRenamed({"customers": "active_customers", "amount": "gmv"})


def product_performance(sales: DataFrame) -> DataFrame:
    """Aggregate orders, items, revenue and buyers for each product sold."""
    totals = summarise(sales, "product_id", "product_name", "category")
    renamed_df = totals.withColumnsRenamed({"customers": "buyers", "amount": "revenue"})
    return renamed_df.select(*PRODUCT_PERFORMANCE.columns)


def customer_segments(
    sales: DataFrame, bounds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Compute lifetime orders, total spend and the value segment of each customer with a sale."""
    totals = summarise(sales, *CUSTOMER_GRAIN).withColumnRenamed(
        "amount", "total_spent"
    )
    return assign_segments(totals, bounds)


def assign_segments(
    totals: DataFrame, bounds: SegmentThresholds = SegmentThresholds()
) -> DataFrame:
    """Derive the remaining customer mart columns from `orders_count` and `total_spent`."""
    total_spent = F.col("total_spent")
    orders_count = F.col("orders_count")
    derived_columns = {
        "avg_order_value": average_per_order(total_spent, orders_count),
        "segment": bounds.segment(total_spent, orders_count),
    }
    return totals.withColumns(derived_columns).select(*CUSTOMER_SEGMENTS.columns)


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table derived from the sales table."""

    build: Callable[[DataFrame], DataFrame]
    key: str  # Mart rows for a value of this column depend only on the sales with that value.
    money: str  # Monetary column that sums to the total amount of all sales.


MARTS = {
    DAILY_SALES: Mart(daily_sales, "order_date", "gmv"),
    CUSTOMER_SEGMENTS: Mart(customer_segments, "customer_id", "total_spent"),
    PRODUCT_PERFORMANCE: Mart(product_performance, "product_id", "revenue"),
}


def guard_money_overflow(mart: Table) -> AbstractContextManager:
    """Return a context manager that raises `QualityError` if the mart's amounts overflow."""
    return enforcing(NoMoneyOverflow(mart.name, MARTS[mart].money))


def audit(lake: Lake, sales: DataFrame, marts: Mapping[Table, DataFrame]) -> None:
    """Run the gold quality gate on the given marts, raising `QualityError` if a rule fails."""
    datasets = {silver.DATASET: sales} | {mart.name: df for mart, df in marts.items()}
    run_quality_gate(
        lake, "gold", datasets, [rule for rule in RULES if rule.dataset in datasets]
    )


def publish(
    lake: Lake, sales: DataFrame, marts: Collection[Table] = tuple(MARTS)
) -> None:
    """Compute and stage each mart once, then publish them to gold only if every rule passes."""
    with staged_update(lake) as update:

        def stage_mart(mart: Table) -> DataFrame:
            with guard_money_overflow(mart):
                return update.replace(mart, MARTS[mart].build(sales))

        staged_dfs = run_concurrently(
            lake.spark, (partial(stage_mart, mart) for mart in marts)
        )
        audit(lake, sales, dict(zip(marts, staged_dfs)))


def create_lake_with_marts(exports: Exports, *marts: Table) -> Lake:
    """Create a scratch lake containing the silver table and the given marts built from it."""
    lake = silver.create_lake_with_sales(exports)
    publish(lake, lake.read(SALES), marts)
    return lake


def gold_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily sales mart from the silver table and return the resulting gold table."""
    return create_lake_with_marts(Exports(spark, source_dir), DAILY_SALES).read(
        DAILY_SALES
    )


def gold_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer mart from the silver table and return the resulting gold table."""
    return create_lake_with_marts(Exports(spark, source_dir), CUSTOMER_SEGMENTS).read(
        CUSTOMER_SEGMENTS
    )


def gold_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the product mart from the silver table and return the resulting gold table."""
    lake = create_lake_with_marts(Exports(spark, source_dir), PRODUCT_PERFORMANCE)
    return lake.read(PRODUCT_PERFORMANCE)


def gold_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Try to publish marts from unvalidated orders and return the gate report, pass or fail."""
    lake = Lake.scratch(spark)
    inputs = Exports(spark, source_dir).read_all(*silver.INPUTS)
    unvalidated_sales = materialize(silver.downcast_quantity(silver.enrich(**inputs)))
    with suppress(QualityError):
        publish(lake, unvalidated_sales)
    return read_gate_report(lake, "gold")
