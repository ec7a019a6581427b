"""Predict churn: which existing buyers will make no purchase in the next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.models.risk import fit_risk_model, evaluate_risk, with_risk
from tillhouse.models.store import ModelStore
from tillhouse.plans import bronze, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

MODEL_NAME = "customer_churn"
HORIZON_DAYS = 31

# Lookback windows for active-day counts, used alongside recency, tenure and lifetime activity rate.
_LOOKBACK_DAYS = (14, 30, 60)
_SIGNALS = ("bought", "browsed")
_FEATURES = [
    "tenure",
    *(
        f"{s}_{suffix}"
        for s in _SIGNALS
        for suffix in ("last", "rate", *_LOOKBACK_DAYS)
    ),
]


def build_feature_snapshots(
    sales: DataFrame, events: DataFrame, *cutoffs: date
) -> DataFrame:
    """Build point-in-time features and churn labels for customers who bought before each cutoff."""
    purchases = sales.select("customer_id", "order_date", F.lit("bought"))
    browse_events = events.select(
        "customer_id", utc_date("event_time"), F.lit("browsed")
    )
    activity = (
        purchases.union(browse_events).toDF("customer_id", "day", "signal").distinct()
    )
    activity = activity.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    age_days = F.datediff("cutoff", "day")

    def days_since(signal: str) -> Column:
        return F.when((F.col("signal") == signal) & (age_days > 0), age_days)

    tenure = F.max(F.when(age_days > 0, age_days))
    features = {"tenure": tenure}
    for signal in _SIGNALS:
        features[f"{signal}_last"] = F.coalesce(F.min(days_since(signal)), tenure)
        features[f"{signal}_rate"] = F.count(days_since(signal)) / (
            tenure / HORIZON_DAYS + 1
        )
        features |= {
            f"{signal}_{days}": F.count_if(days_since(signal) <= days)
            for days in _LOOKBACK_DAYS
        }
    bought_in_horizon = (F.col("signal") == "bought") & age_days.between(
        1 - HORIZON_DAYS, 0
    )
    customers = activity.groupBy("cutoff", "customer_id").agg(
        (F.count(days_since("bought")) > 0).alias("is_buyer"),
        (F.count_if(bought_in_horizon) == 0).alias("churned"),
        *(F.log1p(value).alias(name) for name, value in features.items()),
    )
    return customers.filter("is_buyer").drop("is_buyer")


def predict_churn(
    lake: Lake, sales: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the month before the cutoff, save the model, and score the buyers at the cutoff."""
    store = ModelStore(lake, MODEL_NAME)
    train_cutoff = cutoff - timedelta(HORIZON_DAYS)
    snapshots = materialize(
        build_feature_snapshots(sales, events, train_cutoff, cutoff)
    )
    store.save(
        fit_risk_model(
            snapshots.filter(F.col("cutoff") == train_cutoff), "churned", _FEATURES
        )
    )
    scored = with_risk(store.load(), snapshots.filter(F.col("cutoff") == cutoff))
    store.record_quality(evaluate_risk(scored, "churned"))
    return scored.select("customer_id", "churned", "risk")


def score_churn(
    lake: Lake, sales: DataFrame, events: DataFrame, cutoff: date
) -> DataFrame:
    """Score each buyer's churn risk at the cutoff using the saved model, without retraining."""
    snapshots = build_feature_snapshots(sales, events, cutoff)
    return with_risk(ModelStore(lake, MODEL_NAME).load(), snapshots).select(
        "customer_id", "risk"
    )


def customer_churn_risk(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Return each buyer's predicted churn risk and true label for the 31 days from the cutoff."""
    exports = Exports(spark, source_dir)
    events = bronze.get_accepted_rows("events", exports.read("events"))
    return predict_churn(
        Lake.scratch(spark), silver.build_sales_from_exports(exports), events, cutoff
    )
