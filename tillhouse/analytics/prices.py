"""Pricing analytics: discounts, month-over-month revenue decomposition and demand by price."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import AS_OF_INPUTS, sales_as_of
from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.functions.dates import month_key
from tillhouse.functions.money import (
    MONEY,
    decimal_parts,
    line_amount,
    money_sum,
    money_sum_or_zero,
    to_cents,
)
from tillhouse.operators.changes import is_delete, latest_changes
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports


def compute_discounts(sales: DataFrame) -> DataFrame:
    """Compare charged amounts with list values by month and category.

    Price and quantity are multiplied before rounding. Sales with a null price, quantity or
    amount cannot be compared and are excluded.
    """
    priced_sales = with_columns_no_pushdown(sales, price=decimal_parts("base_price"))
    comparable_sales = with_columns_no_pushdown(
        priced_sales, listed=line_amount("price", "quantity")
    )
    comparable_sales = comparable_sales.dropna(subset=["listed", "total_amount"])
    totals = comparable_sales.groupBy(
        month_key("order_date").alias("month_key"), "category"
    ).agg(
        F.count("*").alias("sale_rows"),
        F.count_if(F.col("total_amount") < F.col("listed")).alias("discounted_rows"),
        money_sum("listed").alias("list_value"),
        money_sum("total_amount").alias("charged"),
    )
    discount_amount = (F.col("list_value") - F.col("charged")).cast("double")
    return totals.withColumn(
        "discount_rate", F.try_divide(discount_amount, "list_value")
    )


def discount_depth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report discounts off the list price as of the order date, so price changes are not counted."""
    return compute_discounts(
        sales_as_of(**Exports(spark, source_dir).read_all(*AS_OF_INPUTS))
    )


def decompose_revenue_changes(
    sales: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Decompose each category's month-over-month revenue change into five exact components.

    A unit price requires both an amount and a quantity; the change in all other sales is
    `unpriced`. Products with priced sales in only one of the two months are `gained` or `lost`. For
    the rest, `volume` is the change in quantity at the previous month's unrounded average price,
    and `price` is the residual.
    """
    month = F.trunc("order_date", "month").alias("month")
    is_priced = F.isnotnull("total_amount") & F.isnotnull("quantity")
    monthly_sales = sales.groupBy("category", "product_id", month).agg(
        money_sum("total_amount").alias("total"),
        money_sum(F.when(is_priced, F.col("total_amount"))).alias("amount"),
        F.sum(F.when(is_priced, F.col("quantity"))).alias("items"),
    )
    # Emit each row twice: for its own month, and as the baseline for the next month.
    exploded = monthly_sales.withColumn("ago", F.explode(F.lit([0, 1])))
    exploded = exploded.withColumn("month", F.add_months("month", "ago"))
    exploded = exploded.filter(
        F.col("month").between(first_month.replace(day=1), last_month)
    )
    pivoted = exploded.groupBy("month", "category", "product_id").agg(
        *(
            F.max(F.when(F.col("ago") == months_ago, F.col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for months_ago, prefix in enumerate(("new", "old"))
            for metric in ("total", "amount", "items")
        )
    )
    volume_sql = f"CAST((new_items - old_items) * old_amount / old_items AS {MONEY})"
    unpriced_sql = "(zeroifnull({0}_total) - zeroifnull({0}_amount))".format
    components = {
        "previous_revenue": "old_total",
        "gained": "if(old_amount IS NULL, new_amount, NULL)",
        "lost": "if(new_amount IS NULL, -old_amount, NULL)",
        "volume": volume_sql,
        "price": f"new_amount - old_amount - {volume_sql}",
        "unpriced": f"{unpriced_sql('new')} - {unpriced_sql('old')}",
        "revenue": "new_total",
    }
    return pivoted.groupBy(month_key("month").alias("month_key"), "category").agg(
        *(
            money_sum_or_zero(F.expr(sql)).alias(name)
            for name, sql in components.items()
        )
    )


def revenue_bridge(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 3, 1),
) -> DataFrame:
    """Attribute each category's monthly revenue change to assortment, volume and price."""
    return decompose_revenue_changes(
        build_sales_from_exports(Exports(spark, source_dir)), first_month, last_month
    )


def build_price_intervals(
    products: DataFrame, product_changes: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build each product's maximal intervals of constant, positive list `price` in a date range.

    The last change of each day sets that day's price, so a product has at most one row per day in
    the range, regardless of how often it changed.
    """
    change_log = product_changes.unionByName(products, allowMissingColumns=True)
    change_log = change_log.withColumn(
        "first_day", F.greatest(F.col("changed_at").cast("date"), F.lit(first_day))
    )
    daily_prices = latest_changes(
        change_log.filter(F.col("first_day") <= last_day), "product_id", "first_day"
    )
    daily_prices = daily_prices.withColumn(
        "price", F.when(~is_delete(), to_cents("base_price"))
    )

    product_window = Window.partitionBy("product_id").orderBy("first_day")
    price_changes = daily_prices.withColumn(
        "before", F.lag("price").over(product_window)
    ).filter("NOT price <=> before")
    end_date = F.coalesce(
        F.date_sub(F.lead("first_day").over(product_window), 1), F.lit(last_day)
    )
    intervals = price_changes.select(
        "product_id", "first_day", end_date.alias("last_day"), "price"
    )
    return intervals.filter("price > 0")


def compute_demand_by_price(sales: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute demand per price interval and its ratio to the previous one, for products with sales."""
    daily_sales = sales.groupBy("product_id", "order_date").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("total_amount")
    )
    in_interval = F.col("order_date").between(F.col("first_day"), F.col("last_day"))
    by_interval = intervals.join(daily_sales, "product_id").groupBy(intervals.columns)
    totals = by_interval.agg(
        F.zeroifnull(F.sum(F.when(in_interval, F.col("quantity")))).alias("items_sold"),
        money_sum_or_zero(F.when(in_interval, F.col("total_amount"))).alias("revenue"),
    )

    def ratio_to_previous(value: Column) -> Column:
        previous = F.lag(value).over(
            Window.partitionBy("product_id").orderBy("first_day")
        )
        return F.try_divide(value, previous)

    items_per_day = F.col("items_sold") / (F.datediff("last_day", "first_day") + 1)
    return totals.withColumns(
        {
            "items_per_day": items_per_day,
            "price_ratio": ratio_to_previous(F.col("price").cast("double")),
            "demand_ratio": ratio_to_previous(items_per_day),
        }
    )


def price_response(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Report product sales at each list price and the change in daily demand between prices."""
    exports = Exports(spark, source_dir)
    catalogue = exports.read("products"), exports.read("product_changes")
    return compute_demand_by_price(
        build_sales_from_exports(exports),
        build_price_intervals(*catalogue, first_day, last_day),
    )
