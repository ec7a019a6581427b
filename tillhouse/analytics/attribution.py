"""Attribute revenue to the products that customers viewed before ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.bronze import valid_events
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import VIEW
from tillhouse.storage.scratch import materialize

_CUSTOMER_DAY_KEYS = ["customer_id", "day"]
_CUSTOMER_DAY_PRODUCT_KEYS = [*_CUSTOMER_DAY_KEYS, "product_id"]


def attribute_sales_to_views(
    sales_df: DataFrame, events_df: DataFrame, days_before: int
) -> DataFrame:
    """Split each sale equally across the customer's recent views (linear attribution).

    The lookback window covers the order date and the preceding `days_before` days. For each
    product, return its `views`, the revenue attributed to them from its own sales
    (`direct_revenue`) and from other products' sales (`assisted_revenue`), and its revenue from
    sales with no views in the window (`unattributed_revenue`).

    To avoid joining individual sales to views, both are pre-aggregated by customer, day and
    product, and window functions run only over each customer's daily totals.
    """
    views_df = events_df.filter(
        (F.col("event_type") == VIEW) & F.isnotnull("product_id")
    )
    views_df = views_df.select(
        "customer_id", utc_date("event_time"), "product_id", F.lit(1), F.lit(0)
    )
    purchases_df = sales_df.select(
        "customer_id", "order_date", "product_id", F.lit(0), "total_amount"
    )
    agg_exprs = [
        F.sum("views").alias("views"),
        money_sum_or_zero("amount").alias("amount"),
    ]
    activity_df = (
        views_df.union(purchases_df)
        .toDF(*_CUSTOMER_DAY_PRODUCT_KEYS, "views", "amount")
        .withColumn("day", F.unix_date("day"))
    )
    daily_product_df = materialize(
        activity_df.groupBy(_CUSTOMER_DAY_PRODUCT_KEYS).agg(*agg_exprs)
    )

    customer_window = Window.partitionBy("customer_id").orderBy("day")
    daily_df = daily_product_df.groupBy(_CUSTOMER_DAY_KEYS).agg(*agg_exprs)
    daily_df = daily_df.withColumn(
        "sharers", F.sum("views").over(customer_window.rangeBetween(-days_before, 0))
    )
    sale_day = F.when(F.col("amount") > 0, F.struct("day", "amount", "sharers"))
    attributable_sales = F.collect_list(sale_day).over(
        customer_window.rangeBetween(0, days_before)
    )
    enriched_df = lookup_join(
        daily_product_df,
        daily_df.select(
            *_CUSTOMER_DAY_KEYS, "sharers", attributable_sales.alias("served")
        ),
        *_CUSTOMER_DAY_KEYS,
    )

    touchpoints_df = enriched_df.filter("views > 0").select(
        "customer_id", "product_id", "views", F.inline("served")
    )
    product_sales_df = daily_product_df.filter("amount > 0").select(
        *_CUSTOMER_DAY_PRODUCT_KEYS, F.col("amount").alias("own")
    )
    attributed_df = lookup_join(
        touchpoints_df, product_sales_df, *_CUSTOMER_DAY_PRODUCT_KEYS, how="left"
    ).selectExpr(
        "product_id",
        "double(own) * views / sharers AS direct",
        "double(amount - zeroifnull(own)) * views / sharers AS assisted",
    )
    views_and_unattributed_df = enriched_df.selectExpr(
        "product_id", "views", "if(sharers = 0, amount, NULL) AS unshared"
    )
    by_product = attributed_df.unionByName(
        views_and_unattributed_df, allowMissingColumns=True
    ).groupBy("product_id")
    return by_product.agg(
        F.sum("views").alias("views"),
        F.zeroifnull(F.sum("direct")).alias("direct_revenue"),
        F.zeroifnull(F.sum("assisted")).alias("assisted_revenue"),
        money_sum_or_zero("unshared").alias("unattributed_revenue"),
    )


def view_attribution(
    spark: SparkSession, source_dir: str, days_before: int = 6
) -> DataFrame:
    """Attribute revenue to views to help identify low-selling products that assist other sales."""
    exports = Exports(spark, source_dir)
    return attribute_sales_to_views(
        build_sales_from_exports(exports),
        valid_events(exports.read("events")),
        days_before,
    )
