"""Customer lifetime value from a discrete-time, weekly buy-till-you-die model.

Following Fader, Hardie and Shang (Marketing Science, 2010), each customer has fixed, latent weekly
purchase and churn probabilities. Any purchase history reduces to three sufficient statistics, so
Spark counts customers per distinct pattern of these. The distribution of the two probabilities is
then fitted by aggregating over the patterns, without collecting them to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum_or_zero, to_cents
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import with_place
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize

# Pickle helpers by value so executors do not need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Frequency (repeat purchase weeks), recency and age, measured from the customer's first week.
_PATTERN_COLUMNS = ["repeats", "last_week", "age"]
_FORECAST_COLUMNS = ["p_active", "weeks_soon", "weeks_ever", "orders_per_week"]
# Grid of possible weekly purchase and churn probabilities.
_PURCHASE_PROBS = np.linspace(0.02, 0.98, 25)[:, None]
_CHURN_PROBS = np.geomspace(0.002, 0.6, 12)[None, :]
_RETENTION_PROBS = 1 - _CHURN_PROBS
# Line search: each EM iteration evaluates these multiples of the last update and keeps the best.
_STEP_SIZES = np.array([1, 2, 4, 8, 16, 32, 64])[:, None, None]
_EM_ITERATIONS = 20
_PATTERNS_PER_BATCH = 2000
# Prior strength, in average weeks, for shrinking weekly spend towards that of similar customers.
_PRIOR_WEEKS = 3


def predict_lifetime_values(
    sales: DataFrame, as_of: date, annual_discount_rate: float = 0.1
) -> DataFrame:
    """Predict each buyer's probability of being active, expected spend and discounted spend.

    Uses the full sales history up to and including `as_of`. Only weeks with at least one sale count
    as elapsed time, so a shop closure or an implausibly early date is not mistaken for a long
    period of customer inactivity.
    """
    histories = materialize(
        _build_purchase_histories(sales.filter(F.col("order_date") <= as_of), as_of)
    )
    patterns = materialize(
        histories.groupBy(_PATTERN_COLUMNS).agg(F.count("*").alias("customers"))
    )
    forecasts = _forecast_patterns(
        patterns,
        _fit_mixture_weights(patterns),
        (1 + annual_discount_rate) ** (-1 / 52),
    )
    customer_forecasts = materialize(
        lookup_join(histories, forecasts, *_PATTERN_COLUMNS)
    )

    order_value, avg_weekly_orders = customer_forecasts.selectExpr(
        "zeroifnull(sum(spent / weeks) / sum(orders_per_week))",
        "zeroifnull(avg(orders / weeks))",
    ).first()
    # Weight by orders rather than weeks, so frequent buyers stay close to their observed spend.
    observed_weight = F.col("orders") / (
        F.col("orders") + _PRIOR_WEEKS * avg_weekly_orders
    )
    spend = observed_weight * F.expr("spent / weeks") + (
        1 - observed_weight
    ) * order_value * F.col("orders_per_week")
    return customer_forecasts.select(
        "customer_id",
        F.col("weeks").cast("int").alias("active_weeks"),
        "p_active",
        to_cents(spend).alias("spend_per_active_week"),
        to_cents(spend * F.col("weeks_soon")).alias("spend_next_4_weeks"),
        to_cents(spend * F.col("weeks_ever")).alias("lifetime_value"),
    )


def customer_lifetime_value(
    spark: SparkSession, source_dir: str, as_of: date = date(2024, 3, 31)
) -> DataFrame:
    """Estimate each buyer's future spend to inform acquisition and retention budgets."""
    return predict_lifetime_values(
        build_sales_from_exports(Exports(spark, source_dir)), as_of
    )


def _build_purchase_histories(sales: DataFrame, as_of: date) -> DataFrame:
    week = F.floor(F.datediff(F.lit(as_of), "order_date") / 7).alias("week")
    weekly_sales = sales.groupBy("customer_id", week).agg(
        money_sum_or_zero("total_amount").alias("spent"),
        F.count_distinct("order_id").alias("orders"),
    )
    weekly_sales = materialize(weekly_sales)
    trading_weeks = with_place(weekly_sales.select("week").distinct(), ["week"])
    by_customer = lookup_join(weekly_sales, trading_weeks, "week").groupBy(
        "customer_id"
    )
    return by_customer.agg(
        F.count("*").alias("weeks"),
        (F.count("*") - 1).alias("repeats"),
        (F.max("place") - F.min("place")).alias("last_week"),
        (F.max("place") - 1).alias("age"),
        F.sum("spent").cast("double").alias("spent"),
        F.sum("orders").alias("orders"),
    )


def _fit_mixture_weights(patterns: DataFrame) -> np.ndarray:
    """Fit independent purchase and churn probability distributions by expectation-maximisation."""
    candidates = np.full(
        (1, _PURCHASE_PROBS.size, _CHURN_PROBS.size),
        1 / (_PURCHASE_PROBS.size * _CHURN_PROBS.size),
    )
    for _ in range(_EM_ITERATIONS):
        totals = _expectation_step(patterns, candidates)
        if not totals.size:
            break
        best_index = totals[:, 0].argmax()
        joint_counts = np.maximum(
            totals[best_index, 1:].reshape(candidates[0].shape), 1e-100
        )
        log_updated = np.log(joint_counts.sum(axis=1, keepdims=True)) + np.log(
            joint_counts.sum(axis=0)
        )
        log_weights = np.log(candidates[best_index]) + _STEP_SIZES * (
            log_updated - np.log(candidates[best_index])
        )
        candidates = np.exp(
            np.maximum(log_weights - log_weights.max(axis=(1, 2), keepdims=True), -200)
        )
        candidates /= candidates.sum(axis=(1, 2), keepdims=True)
    return candidates[0]


def _expectation_step(patterns: DataFrame, candidates: np.ndarray) -> np.ndarray:
    """Return each candidate mixture's log-likelihood, then its expected customers per grid cell."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            likelihood = sum(_pattern_likelihoods(batch)).reshape(len(batch), -1)
            flat_weights = candidates.reshape(len(candidates), -1)
            customer_counts = batch["customers"].to_numpy()
            marginal_likelihood = flat_weights @ likelihood.T
            expected_counts = flat_weights * (
                customer_counts / marginal_likelihood @ likelihood
            )
            values = np.column_stack(
                [np.log(marginal_likelihood) @ customer_counts, expected_counts]
            ).ravel()
            yield pa.record_batch({"slot": np.arange(len(values)), "value": values})

    partial_sums = patterns.mapInArrow(
        compute_partial_sums, "slot bigint, value double"
    )
    totals = partial_sums.groupBy("slot").agg(F.sum("value").alias("total")).toArrow()
    return totals.sort_by("slot")["total"].to_numpy().reshape(len(candidates), -1)


def _forecast_patterns(
    patterns: DataFrame, mixture_weights: np.ndarray, weekly_discount_factor: float
) -> DataFrame:
    discounted_retention = _RETENTION_PROBS * weekly_discount_factor
    per_active_customer = (
        np.ones_like(mixture_weights),
        _PURCHASE_PROBS * sum(_RETENTION_PROBS**week for week in range(1, 5)),
        _PURCHASE_PROBS * discounted_retention / (1 - discounted_retention),
    )
    # Assuming Poisson arrivals, a higher purchase probability implies more orders per active week.
    orders_per_week = (-np.log1p(-_PURCHASE_PROBS) / _PURCHASE_PROBS).ravel()

    def forecast_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            active, churned = _pattern_likelihoods(batch)
            weight = (
                mixture_weights
                / np.tensordot(active + churned, mixture_weights)[:, None, None]
            )
            forecasts = [
                np.tensordot(active * weight, value) for value in per_active_customer
            ]
            forecasts.append(
                ((active + churned) * weight).sum(axis=2) @ orders_per_week
            )
            yield pa.record_batch(
                [*batch.select(_PATTERN_COLUMNS).columns, *forecasts],
                _PATTERN_COLUMNS + _FORECAST_COLUMNS,
            )

    schema_fields = [f"{name} bigint" for name in _PATTERN_COLUMNS] + [
        f"{name} double" for name in _FORECAST_COLUMNS
    ]
    return patterns.mapInArrow(forecast_batches, ", ".join(schema_fields))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PATTERNS_PER_BATCH):
            yield batch.slice(start, _PATTERNS_PER_BATCH)


def _pattern_likelihoods(patterns: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's joint likelihood with the active state and with the churned state.

    Array axes are (pattern, purchase probability, churn probability). Each pattern is rescaled to
    prevent underflow on long histories; the scale factor cancels out of every result.
    """
    repeats, last_week, age = (
        patterns[name].to_numpy()[:, None, None] for name in _PATTERN_COLUMNS
    )
    p_idle_week = (1 - _PURCHASE_PROBS) * _RETENTION_PROBS
    prefix_likelihood = repeats * np.log(
        _PURCHASE_PROBS / (1 - _PURCHASE_PROBS)
    ) + last_week * np.log(p_idle_week)
    prefix_likelihood = np.exp(
        prefix_likelihood - prefix_likelihood.max(axis=(1, 2), keepdims=True)
    )
    p_idle_since_last = p_idle_week ** (age - last_week)
    return prefix_likelihood * p_idle_since_last, prefix_likelihood * _CHURN_PROBS * (
        1 - p_idle_since_last
    ) / (1 - p_idle_week)
