"""Predict order cancellations and refunds from features available at order time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import with_columns_no_pushdown
from tillhouse.functions.dates import real_date
from tillhouse.functions.money import to_cents
from tillhouse.models.risk import fit_risk_model, evaluate_risk, with_risk
from tillhouse.models.store import ModelStore
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import silver
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import PAID, STATUS_MIX
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

MODEL_NAME = "order_loss"

_FEATURES = ["log_value", "unpriced", "log_lines", "new_account", "loss_record"]
_NEW_ACCOUNT_DAYS = 14
# Smooth each customer's loss rate with a prior of this many orders at the base rate.
_PRIOR_ORDERS = 10
_BASE_LOSS_RATE = 1 - STATUS_MIX[PAID] / 100


def build_order_features(
    orders: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per order with its features and `lost` label.

    Orders that start before the cutoff use only their pre-cutoff rows.
    """
    order_summaries = materialize(_aggregate_order_lines(orders, products, cutoff))
    registrations = customers.select(
        "customer_id", real_date("registration_date").alias("registered")
    )
    enriched = lookup_join(
        order_summaries,
        _customer_loss_history(order_summaries),
        "customer_id",
        "order_date",
        how="left",
    )
    enriched = lookup_join(enriched, registrations, "customer_id", how="left")
    is_new_account = F.datediff("order_date", "registered").between(
        0, _NEW_ACCOUNT_DAYS
    )
    features = {
        "log_value": F.log1p("value"),
        "unpriced": F.isnull("value").cast("int"),
        "log_lines": F.log("lines"),
        "new_account": is_new_account.cast("int"),
    }
    return enriched.withColumns(features).fillna(0, _FEATURES)


def predict_losses(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders before the cutoff, save the model, and score the remaining orders."""
    store = ModelStore(lake, MODEL_NAME)
    order_features = materialize(
        build_order_features(orders, customers, products, cutoff)
    )
    store.save(
        fit_risk_model(
            order_features.filter("is_past"), "lost", _FEATURES, labels=["category"]
        )
    )
    scored = with_risk(store.load(), order_features.filter(~F.col("is_past")))
    store.record_quality(evaluate_risk(scored, "lost"))
    return scored.select("order_id", "order_date", "lost", "risk")


def score_losses(
    lake: Lake,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Score orders on or after the given cutoff with the saved model, without retraining."""
    new_orders = build_order_features(orders, customers, products, cutoff).filter(
        ~F.col("is_past")
    )
    return with_risk(ModelStore(lake, MODEL_NAME).load(), new_orders).select(
        "order_id", "order_date", "risk"
    )


def order_loss_risk(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the predicted loss risk and actual outcome of each order on or after the cutoff."""
    inputs = Exports(spark, source_dir).read_all(*silver.INPUTS)
    return predict_losses(Lake.scratch(spark), **inputs, cutoff=cutoff)


def _aggregate_order_lines(
    orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    lines = with_columns_no_pushdown(
        orders.filter(F.isnotnull("order_id") & F.col("status").isin(*STATUS_MIX)),
        order_date=real_date("order_date"),
        amount=F.when(F.col("total_amount") > 0, to_cents("total_amount")),
    )
    lines = lines.filter(F.isnotnull("order_date")).withColumn(
        "is_past", F.col("order_date") < cutoff
    )
    lines = lookup_join(
        lines, products.select("product_id", "category"), "product_id", how="left"
    )
    orders_by_period = lines.groupBy("order_id", "is_past").agg(
        F.min("order_date").alias("order_date"),
        F.bool_or(F.col("status") != PAID).alias("lost"),
        F.min("customer_id").alias("customer_id"),
        F.sum("amount").alias("value"),
        F.count("*").alias("lines"),
        F.max(F.struct("amount", "category"))["category"].alias("category"),
    )
    starts_before_cutoff = F.max("is_past").over(Window.partitionBy("order_id"))
    return (
        orders_by_period.withColumn("first", F.col("is_past") == starts_before_cutoff)
        .filter("first")
        .drop("first")
    )


def _customer_loss_history(order_summaries: DataFrame) -> DataFrame:
    """Return the smoothed log ratio of actual to expected losses per customer and day.

    Only orders placed before both that day and the cutoff are counted.
    """
    daily_counts = order_summaries.groupBy("customer_id", "order_date").agg(
        F.count_if("is_past").alias("orders"),
        F.count_if(F.col("is_past") & F.col("lost")).alias("losses"),
    )
    history_window = Window.partitionBy("customer_id").orderBy("order_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    losses = F.sum("losses").over(history_window) + _PRIOR_ORDERS * _BASE_LOSS_RATE
    expected_losses = (
        F.sum("orders").over(history_window) + _PRIOR_ORDERS
    ) * _BASE_LOSS_RATE
    return daily_counts.select(
        "customer_id",
        "order_date",
        F.log(losses / expected_losses).alias("loss_record"),
    )
