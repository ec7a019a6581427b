"""Stream orders into silver and incrementally update the daily and customer marts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import money_sum
from tillhouse.operators.lookup import filter_to_key_range, lookup_join
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    ORDER_QUARANTINE,
    SALES,
)
from tillhouse.storage.updates import StagedUpdate
from tillhouse.streaming.batches import View, extend_views, follow


def start_order_stream(
    orders: DataFrame,
    lake: Lake,
    customers: DataFrame,
    products: DataFrame,
    views: Sequence[View] = (),
    interval: str | None = None,
    name: str = "orders",
) -> StreamingQuery:
    """Validate and enrich a stream of raw orders into silver, quarantining invalid rows."""

    def stage_batch(update: StagedUpdate, batch_df: DataFrame) -> None:
        metrics, rejected_df = update.sort_out(
            SALES, silver.classify_orders(batch_df, customers, products)
        )
        update.publish_as_addition(SALES)
        tasks = [
            partial(update.append, ORDER_QUARANTINE, rejected_df),
            partial(extend_views, update, SALES, metrics.partitions, views),
        ]
        run_concurrently(lake.spark, tasks)

    return follow(orders, lake, name, stage_batch, interval)


class DailySalesView:
    """Maintains the daily mart, recomputing each batch's groups to keep distinct counts exact."""

    table = DAILY_SALES

    def build(self, sales_df: DataFrame) -> DataFrame:
        return gold.daily_sales(sales_df)

    def extend(
        self, update: StagedUpdate, batch_df: DataFrame, partitions: Sequence[str]
    ) -> None:
        lake, grain = update.lake, gold.DAILY_GRAIN
        keys_df = batch_df.select(grain).distinct()
        affected_sales_df = lookup_join(
            lake.read(SALES, partitions), keys_df, *grain, how="semi"
        ).unionByName(batch_df)
        unchanged_df = lookup_join(
            lake.read(self.table, partitions), keys_df, *grain, how="anti"
        )
        with gold.guard_money_overflow(self.table):
            update.replace(
                self.table,
                self.build(affected_sales_df).unionByName(unchanged_df),
                partitions,
            )


class CustomerSegmentsView:
    """Maintains the customer mart, adding each batch's spend and counting orders new to silver."""

    table = CUSTOMER_SEGMENTS

    def build(self, sales_df: DataFrame) -> DataFrame:
        return gold.customer_segments(sales_df)

    def extend(
        self, update: StagedUpdate, batch_df: DataFrame, partitions: Sequence[str]
    ) -> None:
        order_key = [*gold.CUSTOMER_GRAIN, "order_id"]
        existing_sales_df = filter_to_key_range(
            update.lake.read(SALES), batch_df, "order_id"
        )
        new_orders_df = batch_df.select(order_key).subtract(
            existing_sales_df.select(order_key)
        )
        increments_df = new_orders_df.withColumn("orders_count", F.lit(1)).unionByName(
            batch_df.withColumnRenamed("total_amount", "total_spent"),
            allowMissingColumns=True,
        )

        def apply_increments(existing_df: DataFrame) -> DataFrame:
            combined_df = existing_df.unionByName(
                increments_df, allowMissingColumns=True
            )
            totals_df = combined_df.groupBy(gold.CUSTOMER_GRAIN).agg(
                F.sum("orders_count").alias("orders_count"),
                money_sum("total_spent").alias("total_spent"),
            )
            return gold.assign_segments(totals_df)

        with gold.guard_money_overflow(self.table):
            update.merge(
                self.table, batch_df.select("customer_id").distinct(), apply_increments
            )
