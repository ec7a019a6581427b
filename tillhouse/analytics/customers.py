"""Per-customer analytics: recency, frequency and monetary (RFM) scores, and activity metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import money_sum_or_zero, money_or_zero
from tillhouse.operators.running import in_blocks, sum_of, with_preceding
from tillhouse.plans.bronze import valid_events
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import CART, VIEW
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import CUSTOMER_ACTIVITY
from tillhouse.storage.scratch import materialize


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend and recency in days as of the latest sale overall."""
    buyers = sales.groupBy("customer_id").agg(
        F.max("order_date").alias("last_day"),
        F.count_distinct("order_id").alias("orders_count"),
        money_sum_or_zero("total_amount").alias("total_spent"),
    )
    buyers = materialize(buyers)
    recency = F.datediff(buyers.agg(F.max("last_day")).scalar(), "last_day").alias(
        "recency_days"
    )
    return buyers.select("customer_id", recency, "orders_count", "total_spent")


def compute_rfm_scores(sales: DataFrame, max_score: int = 5) -> DataFrame:
    """Score each RFM metric by the exact fraction of buyers with a strictly worse value."""
    buyers = compute_rfm_metrics(sales)
    ranking_metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders_count"),
        "monetary_score": F.col("total_spent"),
    }
    scores = {name: F.lit(1) for name in ranking_metrics}
    for name, score, lower_bound in _compute_score_boundaries(
        buyers, ranking_metrics, max_score
    ):
        scores[name] = F.when(ranking_metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return buyers.withColumns(scores)


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return RFM scores from 1 to 5 for every buyer."""
    return compute_rfm_scores(build_sales_from_exports(Exports(spark, source_dir)))


def build_customer_activity(
    customers: DataFrame, sales: DataFrame, events: DataFrame
) -> DataFrame:
    """Build purchase and browsing metrics, aggregating both to one row per customer before joining."""
    order_keys = ["customer_id", "order_id"]
    category_keys = ["customer_id", "category"]
    subtotals = sales.groupingSets(
        [order_keys, category_keys], *order_keys, "category"
    ).agg(
        money_sum_or_zero("total_amount").alias("spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    is_category = F.isnotnull("category")
    top_category = F.min(F.when(is_category, F.struct(-F.col("spent"), "category")))
    purchase_metrics = subtotals.groupBy("customer_id").agg(
        F.count("order_id").alias("orders_count"),
        F.sum(F.when(is_category, F.col("spent"))).alias("total_spent"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        top_category["category"].alias("top_category"),
    )
    browsing_metrics = events.groupBy("customer_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("views"),
        F.count_if(F.col("event_type") == CART).alias("carts"),
        F.count_distinct(utc_date("event_time")).alias("active_days"),
        F.max("event_time").alias("last_event_time"),
    )
    joined = customers.join(purchase_metrics, "customer_id", "left").join(
        browsing_metrics, "customer_id", "left"
    )
    filled = joined.fillna(0, ["orders_count", "views", "carts", "active_days"])
    filled = filled.withColumn("total_spent", money_or_zero("total_spent"))
    return filled.select(*CUSTOMER_ACTIVITY.columns)


def customer_activity_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the customer activity mart, including customers with no purchases."""
    exports = Exports(spark, source_dir)
    events = valid_events(exports.read("events"))
    activity = build_customer_activity(
        exports.read("customers"), build_sales_from_exports(exports), events
    )
    return Lake.scratch(spark).store(CUSTOMER_ACTIVITY, activity)


def _compute_score_boundaries(
    buyers: DataFrame, metrics: Mapping[str, Column], max_score: int
) -> list[tuple]:
    """Return each score's lower bound in ascending order, at most `max_score` rows per metric.

    Only distinct values are ranked, so a value shared by most buyers takes a single row.
    """
    metric_columns = (
        value.cast("decimal(21,2)").alias(name) for name, value in metrics.items()
    )
    unpivoted = buyers.select(*metric_columns).unpivot(
        [], list(metrics), "measure", "value"
    )
    value_counts = in_blocks(
        unpivoted.groupBy("measure", "value").count(), "measure", "value"
    )
    ranked = with_preceding(
        value_counts, {"worse": sum_of("count")}, keys=["measure"], order=["value"]
    )
    ranked = ranked.withColumn("buyers", buyers.agg(F.count("*")).scalar())
    score = F.expr(f"1 + {max_score:d} * worse div buyers")
    return sorted(ranked.groupBy("measure", score).agg(F.min("value")).collect())
