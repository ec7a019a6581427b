"""Evaluate models on held-out data and check that future data does not leak into predictions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import permutations
from math import log1p
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import collect_rows
from tillhouse.functions.columns import create_literal_df
from tillhouse.functions.dates import utc_date
from tillhouse.functions.money import MONEY
from tillhouse.models import (
    churn,
    clusters,
    forecast,
    lifetime_value,
    order_loss,
    recommendations,
)
from tillhouse.models.store import ModelStore
from tillhouse.plans import bronze, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize

CUTOFF = date(2024, 3, 1)


@pytest.fixture(scope="module")
def exports(spark, data_dir) -> Exports:
    return Exports(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def sales(exports):
    return materialize(silver.build_sales_from_exports(exports))


@pytest.fixture
def past(sales):
    return sales.filter(F.col("order_date") < CUTOFF)


def collect_risk_scores(scored) -> dict[int, float]:
    return dict(collect_rows(scored.select(scored.columns[0], "risk")))


def test_churn(lake, exports, sales, past):
    events = bronze.get_accepted_rows("events", exports.read("events"))
    scored = churn.predict_churn(lake, sales, events, CUTOFF)
    buyers = {row.customer_id for row in past.collect()}
    holdout_buyers = {
        row.customer_id for row in sales.filter(F.col("order_date") >= CUTOFF).collect()
    }
    labels = dict(collect_rows(scored.select("customer_id", "churned")))
    assert labels == {customer: customer not in holdout_buyers for customer in buyers}
    auc = brute_force.area_under_roc(collect_rows(scored.select("churned", "risk")))
    assert auc >= 0.70
    assert ModelStore(lake, churn.MODEL_NAME).quality()[
        "area_under_roc"
    ] == pytest.approx(auc, 1e-3)

    expected = pytest.approx(collect_risk_scores(scored), abs=1e-9)
    pre_cutoff_inputs = (past, events.filter(utc_date("event_time") < CUTOFF), CUTOFF)
    assert collect_risk_scores(churn.score_churn(lake, *pre_cutoff_inputs)) == expected
    assert (
        collect_risk_scores(churn.predict_churn(lake, *pre_cutoff_inputs)) == expected
    )


def test_churn_features_use_full_purchase_history(spark, raw):
    purchases = [
        (1, CUTOFF - timedelta(70)),
        (2, CUTOFF - timedelta(400)),
        (2, CUTOFF - timedelta(500)),
    ]
    sales = create_literal_df(
        spark, purchases, {"customer_id": "bigint", "order_date": "date"}
    )
    features = churn.build_feature_snapshots(
        sales, bronze.cast_to_bronze(raw("events")), CUTOFF
    ).orderBy("customer_id")
    actual = collect_rows(features.select("bought_last", "tenure"))
    assert np.expm1(actual).round().tolist() == [[70, 70], [400, 500]]


def test_order_loss(lake, exports):
    orders, *dimensions = exports.read_all(*silver.INPUTS).values()
    scored = order_loss.predict_losses(lake, orders, *dimensions, CUTOFF)
    labels_and_scores = collect_rows(scored.select("lost", "risk"))
    assert brute_force.area_under_roc(labels_and_scores) >= 0.62
    loss_rate, mean_risk = np.mean(labels_and_scores, axis=0)
    assert mean_risk == pytest.approx(loss_rate, abs=0.04)

    is_paid_in_holdout = (F.col("order_date") >= str(CUTOFF)) & (
        F.col("status") == "paid"
    )
    relabeled = orders.withColumn(
        "status", F.when(is_paid_in_holdout, "refunded").otherwise(orders.status)
    )
    expected = pytest.approx(collect_risk_scores(scored), abs=1e-9)
    assert (
        collect_risk_scores(
            order_loss.score_losses(lake, relabeled, *dimensions, CUTOFF)
        )
        == expected
    )
    assert (
        collect_risk_scores(
            order_loss.predict_losses(lake, relabeled, *dimensions, CUTOFF)
        )
        == expected
    )


def test_scores_every_edge_case_order_on_or_after_cutoff(spark, odd_shop, odd_exports):
    order_lines = defaultdict(list)
    for row in odd_exports.read("orders").dropna(subset="order_id").collect():
        if row.status in ("paid", "cancelled", "refunded") and is_valid_date(
            row.order_date
        ):
            order_lines[row.order_id].append(
                (date.fromisoformat(row.order_date), row.status != "paid")
            )
    orders = [
        (key, min(rows)[0], any(lost for _, lost in rows))
        for key, rows in order_lines.items()
    ]
    scored = sorted(collect_rows(order_loss.order_loss_risk(spark, odd_shop)))
    assert [row[:3] for row in scored] == sorted(
        row for row in orders if row[1] >= CUTOFF
    )
    assert scored and all(0 <= row[3] <= 1 for row in scored)


def is_valid_date(text: str | None) -> bool:
    try:
        return str(date.fromisoformat(text or "")) == text
    except ValueError:
        return False


def test_within_cluster_variance_is_low(spark, exports):
    rows = np.array(
        collect_rows(clusters.customer_clusters(spark, exports.folder)), dtype=float
    )
    points, labels = np.log1p(rows[:, 1:4]), rows[:, 4]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    members = [points[labels == cluster] for cluster in range(5)]
    inertia = sum(((group - group.mean(axis=0)) ** 2).sum() for group in members)
    assert inertia <= 0.35 * (points**2).sum()


def test_forecast(lake, sales, past):
    predictions = sorted(collect_rows(forecast.forecast(lake, sales, CUTOFF)))
    training = past.filter("order_date >= '2023-12-01'")
    means = dict(
        collect_rows(training.groupBy("category").agg(F.sum("total_amount") / 91))
    )
    errors = {
        "model_error": sum(
            abs(float(actual) - predicted) for _, _, actual, predicted in predictions
        ),
        "baseline_error": float(
            sum(abs(actual - means[category]) for category, _, actual, _ in predictions)
        ),
    }
    assert len(predictions) == 28 * len(means)
    assert errors["model_error"] < errors["baseline_error"]
    assert ModelStore(lake, forecast.MODEL).quality() == pytest.approx(errors)
    training_only_predictions = sorted(
        collect_rows(forecast.forecast(lake, training, CUTOFF))
    )
    assert [row[3] for row in training_only_predictions] == pytest.approx(
        [row[3] for row in predictions]
    )


def test_recommendations_outperform_best_seller_baseline(lake, sales):
    purchased = defaultdict(set)
    held_out = defaultdict(set)
    recommended = defaultdict(set)
    for row in sales.collect():
        (purchased if row.order_date < CUTOFF else held_out)[row.customer_id].add(
            row.product_id
        )
    for row in recommendations.build_recommendations(lake, sales, CUTOFF).collect():
        recommended[row.customer_id].add(row.product_id)
    buyer_counts = Counter(item for items in purchased.values() for item in items)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))

    hits = Counter()
    for customer, items in purchased.items():
        assert len(recommended[customer] - items) == 10
        best_sellers = [item for item in popular_items if item not in items][:10]
        hits["model_hits"] += bool(held_out[customer] & recommended[customer])
        hits["baseline_hits"] += bool(held_out[customer] & set(best_sellers))
    assert hits["model_hits"] > hits["baseline_hits"]
    assert ModelStore(lake, recommendations.MODEL).quality() == hits


def test_recommendations_match_brute_force_scoring(lake, odd_exports, scattered):
    sales = silver.build_sales_from_exports(odd_exports)
    order_counts = defaultdict(Counter)
    training = sales.filter(F.col("order_date") < CUTOFF)
    for customer, item, _ in set(
        collect_rows(training.select("customer_id", "product_id", "order_id"))
    ):
        order_counts[customer][item] += 1
    buyer_counts = Counter(item for items in order_counts.values() for item in items)
    weights, cooccurrences = {}, defaultdict(Counter)
    for customer, items in order_counts.items():
        weights[customer] = {
            key: n * log1p(len(order_counts) / buyer_counts[key])
            for key, n in items.items()
        }
        for a, b in permutations(items, 2):
            cooccurrences[a][b] += 1

    def smoothed_probability(seed_item: int, item: int) -> float:
        prior = recommendations.PRIOR_PURCHASES
        smoothed_count = (
            cooccurrences[seed_item][item]
            + prior * buyer_counts[item] / buyer_counts.total()
        )
        return smoothed_count / (cooccurrences[seed_item].total() + prior)

    recommended = sorted(
        collect_rows(
            recommendations.build_recommendations(lake, sales, CUTOFF, count=3)
        )
    )
    for customer, items in order_counts.items():
        candidates = set(buyer_counts) - set(items)
        scores = [
            max(
                w * smoothed_probability(seed, item)
                for seed, w in weights[customer].items()
            )
            for item in candidates
        ]
        actual_scores = [score for key, _, _, score in recommended if key == customer]
        assert actual_scores == pytest.approx(sorted(scores, reverse=True)[:3])


def test_recommendations_count_every_pair_of_a_large_basket(spark, lake):
    baskets = {1: range(100), 2: [0], 3: [0, 99]}
    rows = [
        (key, item, key, date(2024, 1, 1))
        for key, items in baskets.items()
        for item in items
    ]
    id_columns = dict.fromkeys(["customer_id", "product_id", "order_id"], "bigint")
    sales = create_literal_df(spark, rows, id_columns | {"order_date": "date"})
    recommended = recommendations.build_recommendations(
        lake, sales, CUTOFF, count=4
    ).filter("customer_id = 2")

    # Product 0 has all three buyers and 100 co-occurrences; there are 103 purchases in total.
    prior = recommendations.PRIOR_PURCHASES
    single_pair_score = log1p(1) * (1 + prior / 103) / (100 + prior)
    assert dict(
        collect_rows(recommended.select("product_id", "score"))
    ) == pytest.approx(
        {
            99: 2 * single_pair_score,
            1: single_pair_score,
            2: single_pair_score,
            3: single_pair_score,
        }
    )


def test_candidates_that_cannot_reach_top_k_are_pruned_before_ranking(
    spark, lake, monkeypatch
):
    baskets = {1: [0, 100], 2: range(5), 3: range(100, 900)}
    rows = [
        (key, item, key, date(2024, 1, 1))
        for key, items in baskets.items()
        for item in items
    ]
    id_columns = dict.fromkeys(["customer_id", "product_id", "order_id"], "bigint")
    sales = create_literal_df(spark, rows, id_columns | {"order_date": "date"})
    ranking_spy = Mock(wraps=recommendations._best_new)
    monkeypatch.setattr(recommendations, "_best_new", ranking_spy)
    recommended = recommendations.build_recommendations(
        lake, sales, CUTOFF, count=2
    ).filter("customer_id = 1")

    # One of product 0's 5 co-occurrences scores higher than one of product 100's 800.
    candidates = ranking_spy.call_args_list[0].args[0].filter("customer_id = 1")
    assert candidates.filter("product_id > 100").isEmpty()
    assert sorted(collect_rows(recommended.select("position", "product_id"))) == [
        (1, 1),
        (2, 2),
    ]


def test_splitting_hot_keys_does_not_change_recommendations(
    lake, odd_exports, monkeypatch
):
    sales = silver.build_sales_from_exports(odd_exports)
    expected = sorted(
        collect_rows(
            recommendations.build_recommendations(lake, sales, CUTOFF, count=3)
        )
    )
    monkeypatch.setattr(recommendations, "CROWDED_SHELF", 5)
    monkeypatch.setattr(recommendations, "_PLACES_PER_KEY", 2)
    assert (
        sorted(
            collect_rows(
                recommendations.build_recommendations(lake, sales, CUTOFF, count=3)
            )
        )
        == expected
    )


def test_lifetime_value_predicts_held_out_spend(sales):
    predictions = lifetime_value.predict_lifetime_values(
        sales, as_of=CUTOFF - timedelta(1)
    ).collect()
    held_out = sales.filter(F.col("order_date").between(CUTOFF, CUTOFF + timedelta(27)))
    spend_by_customer = dict(
        collect_rows(held_out.groupBy("customer_id").sum("total_amount"))
    )
    actual = np.array(
        [float(spend_by_customer.get(row.customer_id) or 0) for row in predictions]
    )
    predicted = np.array([float(row.spend_next_4_weeks) for row in predictions])
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert (
        np.abs(predicted - actual).mean() < 0.7 * np.abs(actual.mean() - actual).mean()
    )
    assert all(row.lifetime_value >= row.spend_next_4_weeks >= 0 for row in predictions)


def test_lifetime_value_ignores_future_dated_sales_and_includes_old_sales(sales):
    as_of = date(2024, 3, 31)

    def append_sale(df, customer: int, order_date: date):
        overrides = {"customer_id": F.lit(customer), "order_date": F.lit(order_date)}
        return df.union(
            sales.filter("total_amount > 0").limit(1).withColumns(overrides)
        )

    def predict_values(df) -> dict[int, float]:
        predictions = lifetime_value.predict_lifetime_values(df, as_of).collect()
        return {row.customer_id: float(row.lifetime_value) for row in predictions}

    with_old_sale = append_sale(sales, -1, as_of - timedelta(weeks=60))
    expected = predict_values(with_old_sale)
    assert expected[-1] > 0
    assert predict_values(
        append_sale(with_old_sale, -2, date(2025, 6, 1))
    ) == pytest.approx(expected, rel=1e-4)


def test_lifetime_value_identifies_churned_customers(spark):
    rng = random.Random(8)
    purchases = []
    is_active = {}
    for customer in range(1500):
        purchase_prob, lifetime_weeks = rng.uniform(0.3, 0.8), rng.expovariate(0.04)
        weeks = [
            w
            for w in range(30)
            if w == 0 or (w < lifetime_weeks and rng.random() < purchase_prob)
        ]
        purchases += [
            (customer, CUTOFF + timedelta(weeks=week), Decimal(100)) for week in weeks
        ]
        is_active[customer] = lifetime_weeks > 29
    columns = {"customer_id": "bigint", "order_date": "date", "total_amount": MONEY}
    sales = create_literal_df(spark, purchases, columns).withColumn(
        "order_id", F.xxhash64(*columns)
    )
    predictions = lifetime_value.predict_lifetime_values(
        sales, CUTOFF + timedelta(weeks=29)
    ).collect()
    assert sum(row.p_active for row in predictions) == pytest.approx(
        sum(is_active.values()), rel=0.05
    )
    assert (
        brute_force.area_under_roc(
            (is_active[r.customer_id], r.p_active) for r in predictions
        )
        > 0.95
    )


@pytest.mark.parametrize(
    "query",
    [
        churn.customer_churn_risk,
        clusters.customer_clusters,
        forecast.gmv_forecast,
        lifetime_value.customer_lifetime_value,
    ],
)
def test_edge_case_rows_produce_no_nulls_or_nans(spark, odd_shop, query):
    rows = collect_rows(query(spark, odd_shop))
    assert rows and not any(value in (None, "NaN") for row in rows for value in row)
