"""Approximate analytics using sketches whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.money import money_sum
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import CATEGORY_BUYER_SKETCHES, DAILY_BUYER_SKETCHES

# Distinct-count sketches have 2^14 entries, for a standard error of 0.8%.
_SKETCH_LG_K = 14
# Tracking this many items keeps the frequency error below 0.1% of the total row count.
_MAX_ITEMS_TRACKED = 3000
# Pre-merge the per-task sketches in this many groups so that no single task receives them all.
_MERGE_GROUPS = 256


def daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per day, region and category."""
    return sales.groupBy("order_date", "region", "category").agg(
        F.hll_sketch_agg("customer_id", _SKETCH_LG_K).alias("buyers"),
        F.count("*").alias("sale_rows"),
    )


def estimate_buyers_by_month_and_region(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by month and region, with all subtotals, from daily sketches alone."""
    cube = sketches.withColumn("month_key", month_key("order_date")).cube(
        "month_key", "region"
    )
    return cube.agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
        F.sum("sale_rows").alias("sale_rows"),
    )


def approx_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write daily buyer sketches and estimate distinct buyers from the stored table."""
    sketches = daily_buyer_sketches(
        build_sales_from_exports(Exports(spark, source_dir))
    )
    return estimate_buyers_by_month_and_region(
        Lake.scratch(spark).store(DAILY_BUYER_SKETCHES, sketches)
    )


def category_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a theta sketch of buyers per category; unlike HyperLogLog, these support intersection."""
    buyer_sketch = F.theta_sketch_agg("customer_id", _SKETCH_LG_K)
    return sales.groupBy("category").agg(buyer_sketch.alias("buyers"))


def estimate_buyer_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate shared buyers for each unordered pair of categories, from one sketch per category."""
    indexed = sketches.select(
        F.row_number().over(Window.orderBy("category")).alias("place"),
        "category",
        "buyers",
    )
    preceding_indices = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    exploded = indexed.filter(F.col("place") > 1).withColumn("place", preceding_indices)
    pairs = exploded.toDF("place", "category_b", "buyers_b").join(
        indexed.toDF("place", "category_a", "buyers_a"), "place"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", _SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return pairs.select(
        "category_a",
        "category_b",
        union_size.alias("either_buyers"),
        F.least(intersection_size, union_size).alias("shared_buyers"),
    )


def approx_buyer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a buyer sketch per category and estimate overlaps from the stored table."""
    sketches = category_buyer_sketches(
        build_sales_from_exports(Exports(spark, source_dir))
    )
    return estimate_buyer_overlap(
        Lake.scratch(spark).store(CATEGORY_BUYER_SKETCHES, sketches)
    )


def estimate_order_value_quantiles(
    sales: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate order value percentiles by month and region, with a rank error of at most 0.1%."""
    priced_sales = sales.filter(F.isnotnull("total_amount"))
    orders = priced_sales.groupBy(
        month_key("order_date").alias("month_key"), "region", "order_id"
    )
    orders = orders.agg(money_sum("total_amount").alias("value"))
    quantile_values = F.percentile_approx(
        "value", [percent / 100 for percent in percents], 1000
    )
    summaries = orders.groupBy("month_key", "region").agg(
        F.count("*").alias("orders_count"),
        F.map_from_arrays(F.lit(list(percents)), quantile_values).alias("quantiles"),
    )
    quantiles = summaries.select(
        "*", F.explode("quantiles").alias("percent", "order_value")
    )
    return quantiles.select(
        "month_key", "region", "percent", "orders_count", "order_value"
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Report approximate order value percentiles, showing the spread that the mean hides."""
    return estimate_order_value_quantiles(
        build_sales_from_exports(Exports(spark, source_dir)), percents
    )


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each key column that account for at least `min_share` of the rows.

    Values below half of `min_share` are never returned. Runs in a single pass with a fixed number
    of counters per task.
    """
    if not 0.004 <= min_share <= 1:
        raise ValueError("the counters resolve shares from 0.4% upwards")
    share_threshold = 0.75 * min_share
    top_k = int(2 / min_share) + 1
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate(`{name}`, {_MAX_ITEMS_TRACKED})").alias(name)
        for name in key_columns
    )
    merge_groups = df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
    merge_groups = merge_groups.groupBy("merge_group").agg(
        F.count("*").alias("rows"), *sketch_aggs
    )
    unpivoted = merge_groups.unpivot(
        "rows", list(key_columns), "key_column", "counters"
    )
    merged = unpivoted.groupBy("key_column").agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(counters, {_MAX_ITEMS_TRACKED})").alias(
            "counters"
        ),
    )
    candidates = merged.selectExpr(
        "*", f"inline(approx_top_k_estimate(counters, {top_k}))"
    )
    hot_keys = candidates.filter(
        F.isnotnull("item") & (F.col("count") >= share_threshold * F.col("rows"))
    )
    return hot_keys.selectExpr(
        "key_column", "item AS key_value", "count AS estimated_rows"
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report hot customer and product keys in events, e.g. bots, shared accounts or viral products."""
    return find_hot_keys(
        Exports(spark, source_dir).read("events"), ["customer_id", "product_id"]
    )
