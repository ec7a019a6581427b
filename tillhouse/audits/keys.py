"""Audits for orphan foreign keys, duplicate keys and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.functions.dates import real_date
from tillhouse.functions.money import MONEY, money_sum_or_zero
from tillhouse.plans import silver
from tillhouse.quality.checks import find_orphan_keys
from tillhouse.quality.rules import ForeignKey
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDER_KEY
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import BRONZE, SALES

FOREIGN_KEYS = [
    ForeignKey(dataset, key, parent, key)
    for dataset in ("orders", "events")
    for key, parent in (("customer_id", "customers"), ("product_id", "products"))
]


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report foreign keys in orders and events, including nulls, missing from the parent tables."""
    datasets = Exports(spark, source_dir).read_all(*BRONZE)
    return union_all(
        find_orphan_keys(datasets, key).select(
            F.lit(key.dataset).alias("dataset"),
            F.lit(key.column).alias("key_column"),
            "*",
        )
        for key in FOREIGN_KEYS
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows (`copies`) and distinct rows (`versions`) per duplicate key, skipping keys with nulls."""
    version_counts = df.dropna(subset=list(keys)).groupBy(df.columns).count()
    key_counts = version_counts.groupBy(*keys).agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return key_counts.filter(F.col("copies") > 1)


def repeated_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate keys in orders and events. A single version indicates exact duplicates."""
    exports = Exports(spark, source_dir)
    orders = find_duplicate_keys(exports.read("orders"), *ORDER_KEY).selectExpr(
        "'orders' AS dataset",
        "order_id AS record_id",
        "product_id",
        "copies",
        "versions",
    )
    events = find_duplicate_keys(exports.read("events"), "event_id").selectExpr(
        "'events' AS dataset", "event_id AS record_id", "copies", "versions"
    )
    return orders.unionByName(events, allowMissingColumns=True)


def find_conflicting_order_ids(orders: DataFrame) -> DataFrame:
    """Find order IDs associated with multiple customers or multiple valid order dates."""
    keyed_orders = orders.filter(F.isnotnull("order_id")).withColumn(
        "day", real_date("order_date")
    )
    order_stats = keyed_orders.groupBy("order_id").agg(
        F.count("*").alias("order_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("day").alias("first_order_date"),
        F.max("day").alias("last_order_date"),
    )
    return order_stats.filter("customers > 1 OR first_order_date < last_order_date")


def order_id_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report reused order IDs, which cause inconsistent order counts across the marts."""
    return find_conflicting_order_ids(Exports(spark, source_dir).read("orders"))


def build_deduplicated_sales(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build sales, dropping exact duplicates before the joins widen the rows."""
    return silver.match_sales(
        silver.get_valid_paid_orders(orders).distinct(), customers, products
    )


def compute_duplicate_impact(sales: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Compare daily row counts and GMV before and after deduplication."""

    def aggregate_by_day(df: DataFrame, count_alias: str, gmv_alias: str) -> DataFrame:
        aggs = F.count("*").alias(count_alias), money_sum_or_zero("total_amount").alias(
            gmv_alias
        )
        return df.groupBy("order_date").agg(*aggs)

    before = aggregate_by_day(sales, "sale_rows", "gmv")
    after = aggregate_by_day(deduplicated, "kept_rows", "kept_gmv")
    overstated_gmv = (F.col("gmv") - F.col("kept_gmv")).cast(MONEY).alias("overstated")
    joined = before.join(after, "order_date")
    return joined.select(
        "order_date", "sale_rows", "kept_rows", "gmv", "kept_gmv", overstated_gmv
    )


def silver_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write deduplicated silver sales and report how much exact duplicates inflate daily totals."""
    inputs = Exports(spark, source_dir).read_all(*silver.INPUTS)
    deduplicated = Lake.scratch(spark).store(SALES, build_deduplicated_sales(**inputs))
    return compute_duplicate_impact(silver.build_sales(**inputs), deduplicated)
