"""Customer and product dimension changes: SCD Type 2 history and product mart restatement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.changes import apply_changes, differences
from tillhouse.operators.history import versions
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_HISTORY,
    MIRROR_PRODUCTS,
    PRODUCT_HISTORY,
    PRODUCT_PERFORMANCE,
    PRODUCT_RESTATEMENTS,
)
from tillhouse.storage.updates import staged_update


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return every version of each customer with its validity period."""
    exports = Exports(spark, source_dir)
    history = versions(
        exports.read("customers"), exports.read("customer_changes"), "customer_id"
    )
    return Lake.scratch(spark).store(CUSTOMER_HISTORY, history)


def product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the history of each product's name, category and price."""
    exports = Exports(spark, source_dir)
    history = versions(
        exports.read("products"), exports.read("product_changes"), "product_id"
    )
    return Lake.scratch(spark).store(PRODUCT_HISTORY, history)


def restate_products(
    lake: Lake, changes: DataFrame, orders: DataFrame, customers: DataFrame
) -> None:
    """Merge product changes and recompute the product mart for the changed products.

    Sales are rebuilt from orders, because a corrected product can have sales that never reached
    silver. Silver keeps the old attributes until rebuilt. Differences go to the restatements table.
    """
    key = "product_id"
    with staged_update(lake) as update:
        merged = apply_changes(lake.read(MIRROR_PRODUCTS), changes, key)
        products = update.replace(MIRROR_PRODUCTS, merged)
        changed_keys = update.keep(changes.select(key).distinct())
        affected_orders = lookup_join(lake.without_erased(orders), changed_keys, key)
        sales = silver.build_sales(affected_orders, customers, products)
        after = update.keep(gold.product_performance(sales))
        update.merge(PRODUCT_PERFORMANCE, changed_keys, lambda _: after)

        before = lake.read(PRODUCT_PERFORMANCE).join(changed_keys, key, "left_semi")
        restatements = differences(before, after, key, ["product_name", "category"])
        restatements = restatements.withColumn(
            "revenue", F.coalesce("new_revenue", "old_revenue")
        )
        update.replace(
            PRODUCT_RESTATEMENTS, restatements.select(*PRODUCT_RESTATEMENTS.columns)
        )


def product_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the revenue added, removed or relabelled by the product changes."""
    exports = Exports(spark, source_dir)
    lake = Lake.scratch(spark)
    lake.overwrite(MIRROR_PRODUCTS, exports.read("products"))
    lake.overwrite(
        PRODUCT_PERFORMANCE,
        gold.product_performance(silver.build_sales_from_exports(exports)),
    )
    inputs = exports.read_all("orders", "customers")
    restate_products(lake, exports.read("product_changes"), **inputs)
    return lake.read(PRODUCT_RESTATEMENTS)
