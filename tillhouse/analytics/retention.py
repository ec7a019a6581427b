"""Retention analytics: active buyers, cohorts, segment transitions and repurchase intervals.

Per-customer windows run over distinct purchase dates, which bounds partition size even under skew.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, month_index, real_date
from tillhouse.functions.money import MONEY, money_sum_or_zero
from tillhouse.plans.gold import SegmentThresholds
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize

ACTIVE_WINDOW_DAYS = (1, 7, 28)  # Rolling window lengths.


def get_purchase_days(sales: DataFrame) -> DataFrame:
    """Return each customer's purchase dates with a 1-based `visit` and the `gap` in days to the next."""
    purchase_days = sales.select("region", "customer_id", "order_date").distinct()
    customer_window = Window.partitionBy("region", "customer_id").orderBy("order_date")
    gap_days = F.datediff(F.lead("order_date").over(customer_window), "order_date")
    return purchase_days.withColumns(
        {"visit": F.row_number().over(customer_window), "gap": gap_days}
    )


def count_active_buyers(sales: DataFrame) -> DataFrame:
    """Compute exact distinct buyer counts per region for the rolling windows ending on each day.

    On any given day, a customer is counted only through their most recent purchase. This reduces
    the distinct counts to sums over a small histogram.
    """
    covered_days = F.least("gap", F.lit(max(ACTIVE_WINDOW_DAYS))).alias("lasts")
    histogram = get_purchase_days(sales).groupBy("region", "order_date", covered_days)
    histogram = materialize(
        histogram.agg(
            F.count("*").alias("buyers"), F.count_if(F.col("visit") == 1).alias("new")
        )
    )
    exploded = histogram.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    )
    exploded = exploded.withColumn("order_date", F.date_add("order_date", "age"))
    exploded = exploded.filter(
        F.col("order_date") <= histogram.agg(F.max("order_date")).scalar()
    )

    def sum_within_days(days: int, count_column: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(count_column)).otherwise(0))

    return exploded.groupBy("region", "order_date").agg(
        *(
            sum_within_days(days, "buyers").alias(f"active_{days}d")
            for days in ACTIVE_WINDOW_DAYS
        ),
        sum_within_days(1, "new").alias("first_time_customers"),
    )


def rolling_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 28-day active buyers and first-time buyers by region."""
    return count_active_buyers(build_sales_from_exports(Exports(spark, source_dir)))


def summarize_repurchase_intervals(sales: DataFrame) -> DataFrame:
    """Compute repeat buyer counts and exact statistics of days between purchases, per region."""
    gap_days, gap_count = F.col("gap"), F.col("gaps")
    by_gap = get_purchase_days(sales).groupBy("region", "gap")
    histogram = by_gap.agg(
        F.count(gap_days).alias("gaps"),
        F.count_if(F.col("visit") == 1).alias("customers"),
        F.count_if(F.col("visit") == 2).alias("repeat_customers"),
    )
    region_window = Window.partitionBy("region")
    cumulative_counts = {
        "no_longer": F.sum(gap_count).over(region_window.orderBy(gap_days)),
        "all": F.sum(gap_count).over(region_window),
    }

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(F.col("no_longer") * 100 >= percent * F.col("all"), gap_days)
        )

    by_region = histogram.withColumns(cumulative_counts).groupBy("region")
    return by_region.agg(
        F.sum("customers").alias("customers"),
        F.sum("repeat_customers").alias("repeat_customers"),
        F.sum(gap_count).alias("gap_count"),
        F.try_divide(F.sum(gap_days * gap_count), F.sum(gap_count)).alias(
            "mean_gap_days"
        ),
        quantile(50).alias("median_gap_days"),
        quantile(90).alias("p90_gap_days"),
    )


def repurchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report repeat buyers and the time between purchases by region."""
    return summarize_repurchase_intervals(
        build_sales_from_exports(Exports(spark, source_dir))
    )


def build_cohorts(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute monthly active buyers and revenue per cohort, starting from its registration month."""
    by_cohort = customers.groupBy(
        month_key(real_date("registration_date")).alias("cohort_month")
    )
    cohort_sizes = by_cohort.agg(F.count("*").alias("cohort_size"))
    month_offset = month_index("order_date") - month_index("registration_date")
    by_month = sales.filter(month_offset >= 0).groupBy(
        month_key("registration_date").alias("cohort_month"),
        month_offset.alias("month_offset"),
    )
    cohort_activity = by_month.agg(
        F.count_distinct("customer_id").alias("active_customers"),
        money_sum_or_zero("total_amount").alias("revenue"),
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
        F.sum("revenue")
        .over(cumulative_window)
        .cast(MONEY)
        .alias("cumulative_revenue"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and revenue for every registration cohort."""
    exports = Exports(spark, source_dir)
    return build_cohorts(exports.read("customers"), build_sales_from_exports(exports))


def count_segment_transitions(
    sales: DataFrame,
    first_month: int,
    last_month: int,
    thresholds: SegmentThresholds = SegmentThresholds(),
) -> DataFrame:
    """Count customers by their segments at the start and end of each month (yyyyMM)."""
    months = [key for key in range(first_month, last_month + 1) if 1 <= key % 100 <= 12]
    if not months:
        raise ValueError(f"the range {first_month} to {last_month} holds no month")
    cutoffs = [months[0] - 1, *months]
    month = month_key("order_date")
    amount = F.col("total_amount")
    orders = sales.groupBy("customer_id", "order_id").agg(
        F.min(month).alias("placed"),
        *(
            F.sum(F.when(month <= cutoff, amount)).alias(f"spent_{cutoff}")
            for cutoff in cutoffs
        ),
    )

    def segment_as_of(cutoff: int) -> Column:
        order_count = F.count_if(F.col("placed") <= cutoff)
        segment = thresholds.segment(F.sum(f"spent_{cutoff}"), order_count)
        return (
            F.when(order_count == 0, "none")
            .otherwise(segment)
            .alias(f"segment_{cutoff}")
        )

    transition_structs = [
        F.struct(
            F.lit(end).alias("month_key"),
            F.col(f"segment_{start}").alias("from_segment"),
            F.col(f"segment_{end}").alias("to_segment"),
        )
        for start, end in pairwise(cutoffs)
    ]
    segments = orders.groupBy("customer_id").agg(*map(segment_as_of, cutoffs))
    transitions = segments.select(F.inline(F.array(*transition_structs))).filter(
        F.col("to_segment") != "none"
    )
    return transitions.groupBy(transitions.columns).agg(F.count("*").alias("customers"))


def segment_migration(
    spark: SparkSession,
    source_dir: str,
    first_month: int = 202312,
    last_month: int = 202403,
) -> DataFrame:
    """Report monthly customer transitions between value segments."""
    return count_segment_transitions(
        build_sales_from_exports(Exports(spark, source_dir)), first_month, last_month
    )
