"""Audit orders against the product catalog for pricing errors and status distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.chances import binomial_tail
from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.functions.dates import month_key, real_date
from tillhouse.functions.money import MONEY, decimal_parts, line_amount, to_cents
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import with_place
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDER_KEY, PAID, STATUS_MIX
from tillhouse.storage.scratch import materialize


def find_mispriced_rows(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return rows whose amount differs from list price times quantity, if both are computable."""
    prices = products.select("product_id", decimal_parts("base_price").alias("price"))
    amounts = with_columns_no_pushdown(
        lookup_join(orders, prices, "product_id"),
        charged=to_cents("total_amount"),
        expected=line_amount("price", "quantity"),
    )
    difference = (
        (F.col("charged") - F.col("expected")).try_cast(MONEY).alias("difference")
    )
    result = amounts.select(
        "order_id", "product_id", "quantity", "charged", "expected", difference
    )
    return result.filter(F.col("difference") != 0)


def order_amount_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw order rows of any status that were not charged at the list price."""
    return find_mispriced_rows(
        **Exports(spark, source_dir).read_all("orders", "products")
    )


def compute_status_mix(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Count rows per status by month and category, with chi-squared `drift` from the baseline."""
    dated = with_columns_no_pushdown(orders, order_date=real_date("order_date"))
    dated = dated.filter(F.isnotnull("order_date"))
    joined = lookup_join(
        dated, products.select("product_id", "category"), "product_id", how="left"
    )
    counts = joined.groupBy(month_key("order_date").alias("month_key"), "category").agg(
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_rows")
            for status in STATUS_MIX
        ),
        F.count("*").alias("all_rows"),
    )
    observed = {status: F.col(f"{status}_rows") for status in STATUS_MIX}
    known_count = sum(observed.values())
    expected = {
        status: known_count * percent / 100 for status, percent in STATUS_MIX.items()
    }
    drift = sum(
        F.try_divide((observed[status] - expected[status]) ** 2, expected[status])
        for status in STATUS_MIX
    )
    metrics = {
        "other_rows": F.col("all_rows") - known_count,
        "loss_rate": F.try_divide(known_count - observed[PAID], known_count),
        "drift": drift,
    }
    return counts.withColumns(metrics).drop("all_rows")


def order_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count paid, cancelled and refunded raw order rows by month and category."""
    return compute_status_mix(
        **Exports(spark, source_dir).read_all("orders", "products")
    )


def find_loss_outliers(
    orders: DataFrame, products: DataFrame, false_share: float
) -> DataFrame:
    """Find products whose cancellation and refund rate is significantly above their category's.

    Each order counts once per product, and is lost if any of those rows is cancelled or refunded.
    `p_value` is the exact binomial upper tail. The false discovery rate is controlled at
    `false_share`, regardless of the number of products tested (Benjamini and Hochberg, 1995).
    Products with a null category are treated as one category.
    """
    settled = orders.filter(F.col("status").isin(*STATUS_MIX) & F.isnotnull("order_id"))
    outcomes = settled.groupBy(ORDER_KEY).agg(
        F.bool_or(F.col("status") != PAID).alias("lost")
    )
    counts = outcomes.groupBy("product_id").agg(
        F.count("*").alias("orders_count"), F.count_if("lost").alias("lost_orders")
    )
    peer_groups = products.select(
        "product_id", "category", F.struct("category").alias("peers")
    )
    counts = materialize(peer_groups.join(counts, "product_id"))
    loss_rate = (F.sum("lost_orders") / F.sum("orders_count")).alias(
        "category_loss_rate"
    )
    stats = lookup_join(counts, counts.groupBy("peers").agg(loss_rate), "peers").drop(
        "peers"
    )

    p_value = binomial_tail("lost_orders", "orders_count", "category_loss_rate")
    ranked = with_place(stats.withColumn("p_value", p_value), ["p_value", "product_id"])
    significant = ranked.filter(
        F.col("p_value") * counts.count() <= F.col("place") * false_share
    )
    return ranked.filter(
        F.col("p_value") <= significant.agg(F.max("p_value")).scalar()
    ).drop("place")


def product_loss_outliers(
    spark: SparkSession, source_dir: str, false_share: float = 0.1
) -> DataFrame:
    """Find products whose cancellations and refunds suggest a product or listing defect."""
    inputs = Exports(spark, source_dir).read_all("orders", "products")
    return find_loss_outliers(**inputs, false_share=false_share)
