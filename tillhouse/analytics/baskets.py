"""Market basket analysis: frequent pairs, frequent itemsets and co-purchase product families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.cooccurrence import (
    frequent_pairs,
    frequent_sets,
    pair_occurrences,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize


def find_frequent_pairs(sales_df: DataFrame, min_orders: int) -> DataFrame:
    """Return product pairs in at least `min_orders` orders, with two-way confidence and lift."""
    basket_items_df = _get_basket_items(sales_df)
    total_orders = basket_items_df.agg(F.count_distinct("basket")).scalar()
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return _count_item_pairs(basket_items_df, min_orders).withColumns(
        {
            "confidence_ab": pair_orders / orders_a,
            "confidence_ba": pair_orders / orders_b,
            "lift": pair_orders.cast("double")
            * total_orders
            / (orders_a.cast("double") * orders_b),
        }
    )


def product_pairs(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return frequent product pairs as cross-selling candidates."""
    return find_frequent_pairs(
        build_sales_from_exports(Exports(spark, source_dir)), min_orders
    )


def find_frequent_itemsets(
    sales_df: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Return frequent product itemsets, flagging those with no superset in the result as maximal."""
    itemsets_df = frequent_sets(_get_basket_items(sales_df), min_orders, max_size)
    immediate_subsets = F.transform("items", lambda item: F.array_remove("items", item))
    non_maximal_df = itemsets_df.filter(F.size("items") > 2).select(
        F.explode(immediate_subsets).alias("items")
    )
    non_maximal_df = non_maximal_df.distinct().withColumn("contained", F.lit(True))
    return itemsets_df.join(non_maximal_df, "items", "left").select(
        F.col("items").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("orders_count"),
        F.isnull("contained").alias("is_maximal"),
    )


def frequent_product_sets(
    spark: SparkSession, source_dir: str, min_orders: int = 3, max_size: int = 4
) -> DataFrame:
    """Return frequent product itemsets as bundle candidates."""
    return find_frequent_itemsets(
        build_sales_from_exports(Exports(spark, source_dir)), min_orders, max_size
    )


def cluster_products(
    sales_df: DataFrame, min_orders: int, min_percent: int
) -> DataFrame:
    """Cluster products into the connected components of the co-purchase graph.

    An edge requires at least `min_orders` shared orders, making up at least `min_percent` percent
    of each product's orders.
    """
    basket_items_df = _get_basket_items(sales_df)
    meets_min_percent = F.col("pair_orders") * 100 >= min_percent * F.greatest(
        "orders_a", "orders_b"
    )
    edges_df = _count_item_pairs(basket_items_df, min_orders).filter(meets_min_percent)
    edges_df = materialize(edges_df.select("product_a", "product_b").toDF("a", "b"))

    degrees_df = (
        edges_df.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .count()
    )
    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy("component").agg(F.count("*").alias("size"))
    clusters_df = lookup_join(components_df, sizes_df, "component").join(
        degrees_df, "node"
    )
    sold_products_df = basket_items_df.select(F.col("item").alias("node")).distinct()
    return sold_products_df.join(clusters_df, "node", "left").select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("family_id"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
        F.zeroifnull("count").alias("links"),
    )


def product_families(
    spark: SparkSession, source_dir: str, min_orders: int = 2, min_percent: int = 5
) -> DataFrame:
    """Assign each sold product to a co-purchase family."""
    return cluster_products(
        build_sales_from_exports(Exports(spark, source_dir)), min_orders, min_percent
    )


def _get_basket_items(sales_df: DataFrame) -> DataFrame:
    return materialize(
        sales_df.select("order_id", "product_id").toDF("basket", "item").distinct()
    )


def _count_item_pairs(basket_items_df: DataFrame, min_orders: int) -> DataFrame:
    pairs_df = frequent_pairs(pair_occurrences(basket_items_df, min_orders), min_orders)
    pairs_df = pairs_df.selectExpr(
        "item_a AS product_a", "item_b AS product_b", "baskets AS pair_orders"
    )
    order_counts_df = basket_items_df.groupBy("item").count()
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            order_counts_df.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    return pairs_df
