"""Product analytics: best sellers, ABC classification and unsold products."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, utc_date
from tillhouse.functions.money import MONEY, money_sum_or_zero
from tillhouse.operators.running import in_blocks, sum_of, with_preceding
from tillhouse.plans.bronze import valid_events
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import VIEW


def rank_best_sellers(sales: DataFrame, top_n: int) -> DataFrame:
    """Return the top products per month, region and category, with their share of group revenue.

    The group total is ranked with the products at position zero. The rank limit lets each task
    shuffle only its local top rows, so no task sorts an entire group.
    """
    group_keys = ["month_key", "region", "category"]
    product_keys = [*group_keys, "product_id"]
    sales_with_month = sales.withColumn("month_key", month_key("order_date"))
    totals = sales_with_month.groupingSets(
        [product_keys, group_keys], *product_keys
    ).agg(
        money_sum_or_zero("total_amount").alias("revenue"),
        F.zeroifnull(F.sum("quantity")).alias("items_sold"),
        F.grouping("product_id").alias("is_total"),
    )
    sort_order = F.desc("is_total"), F.desc("revenue"), "product_id"
    rank_window = Window.partitionBy(group_keys).orderBy(*sort_order)
    ranked = totals.withColumn("place", F.row_number().over(rank_window))
    revenue_share = F.try_divide(
        F.col("revenue").cast("double"), F.first("revenue").over(rank_window)
    )
    top_ranked = ranked.filter(F.col("place") <= top_n + 1).select(
        *group_keys,
        (F.col("place") - 1).alias("position"),
        "product_id",
        "revenue",
        "items_sold",
        revenue_share.alias("revenue_share"),
    )
    return top_ranked.filter(F.col("position") > 0)


def top_products(spark: SparkSession, source_dir: str, count: int = 10) -> DataFrame:
    """Report the best-selling products by month, region and category."""
    return rank_best_sellers(
        build_sales_from_exports(Exports(spark, source_dir)), count
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each product by the cumulative revenue share of higher-ranked products."""
    revenues = sales.groupBy("product_id").agg(
        money_sum_or_zero("total_amount").alias("revenue")
    )
    sort_order = [F.desc("revenue"), F.col("product_id")]
    revenues = in_blocks(revenues, *sort_order)
    preceding_aggs = {
        "products_ahead": sum_of(F.lit(1)),
        "revenue_ahead": sum_of("revenue"),
    }
    total_revenue = revenues.agg(F.sum("revenue")).scalar()
    scaled_revenue_ahead = F.col("revenue_ahead") * 100
    abc_class = F.when(scaled_revenue_ahead < a_percent * total_revenue, "A").when(
        scaled_revenue_ahead < b_percent * total_revenue, "B"
    )
    return with_preceding(revenues, preceding_aggs, order=sort_order).select(
        "product_id",
        "revenue",
        (F.col("products_ahead") + 1).alias("position"),
        (F.col("revenue_ahead") + F.col("revenue"))
        .cast(MONEY)
        .alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ABC class of every product sold."""
    return assign_abc_classes(build_sales_from_exports(Exports(spark, source_dir)))


def find_unsold_products(
    products: DataFrame,
    sales: DataFrame,
    events: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Find catalogue products with no sales in a period, with their last sale date and view count."""
    last_sales = sales.filter(F.col("order_date") <= last_day).groupBy("product_id")
    last_sales = last_sales.agg(F.max("order_date").alias("last_sale_date"))
    in_period = utc_date("event_time").between(first_day, last_day)
    view_counts = (
        events.filter((F.col("event_type") == VIEW) & in_period)
        .groupBy("product_id")
        .count()
    )
    unsold = products.join(last_sales, "product_id", "left").filter(
        F.isnull("last_sale_date") | (F.col("last_sale_date") < first_day)
    )
    return unsold.join(view_counts, "product_id", "left").select(
        "product_id",
        "category",
        "last_sale_date",
        F.datediff(F.lit(last_day), "last_sale_date").alias("idle_days"),
        F.zeroifnull("count").alias("views"),
    )


def idle_products(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 3, 2),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Report products that the product mart omits because they have no sales in the period."""
    exports = Exports(spark, source_dir)
    events = valid_events(exports.read("events"))
    return find_unsold_products(
        exports.read("products"),
        build_sales_from_exports(exports),
        events,
        first_day,
        last_day,
    )
