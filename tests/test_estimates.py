"""Test queries that have no exact SQL equivalent against exact values or brute-force results."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import connect, collect_rows
from tillhouse.analytics import accounts, browsing, sketches
from tillhouse.crosscheck import prepend_shared_definitions


@pytest.fixture(params=["odd rows", "shared tables"])
def folder(request, odd_shop, data_dir) -> str:
    return odd_shop if request.param == "odd rows" else str(data_dir / "sf0.01")


def run_reference_sql(folder: str, statement: str) -> list[tuple]:
    return connect(folder).sql(prepend_shared_definitions(statement)).fetchall()


def monthly_sales(folder: str, columns: str) -> list[tuple]:
    return run_reference_sql(
        folder,
        f"SELECT strftime(order_date, '%Y%m')::INT, region, {columns} FROM sales",
    )


def test_active_customers(spark, folder):
    buyers = defaultdict(list)
    for month, region, customer_id in monthly_sales(folder, "customer_id"):
        for group in product((month, None), (region, None)):
            buyers[group].append(customer_id)
    estimates = collect_rows(sketches.approx_active_customers(spark, folder))
    assert len(estimates) == len(buyers)
    for month, region, customer_count, sale_rows in estimates:
        assert customer_count == pytest.approx(
            len(set(buyers[month, region])), rel=0.05, abs=2
        )
        assert sale_rows == len(buyers[month, region])


def test_buyer_overlap(spark, folder):
    buyers = run_reference_sql(
        folder, "SELECT category, list(customer_id) FROM sales GROUP BY category"
    )
    expected = [
        (a, b, len({*buyers_a, *buyers_b}), len(set(buyers_a) & set(buyers_b)))
        for (a, buyers_a), (b, buyers_b) in combinations(sorted(buyers), 2)
    ]
    assert (
        sorted(collect_rows(sketches.approx_buyer_overlap(spark, folder))) == expected
    )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    sales = spark.range(1_000_000).selectExpr(
        "if(id < 600000, id, id - 200000) AS customer_id",
        "if(id < 600000, 'Home', 'Toys') AS category",
        "DATE '2024-03-01' AS order_date",
        "'North' AS region",
    )
    by_category = sketches.category_buyer_sketches(sales)
    by_day = sketches.daily_buyer_sketches(sales)
    (overlap,) = sketches.estimate_buyer_overlap(by_category).collect()
    assert overlap[2:] == pytest.approx((800_000, 200_000), abs=40_000)
    estimate = sketches.estimate_buyers_by_month_and_region(by_day).first()
    assert estimate.active_customers == pytest.approx(800_000, rel=0.05)
    sizes = by_category.select(F.length("buyers")).union(
        by_day.select(F.length("buyers"))
    )
    assert max(collect_rows(sizes)) < (300_000,)


def test_order_value_quantiles(spark, folder):
    order_totals = defaultdict(Counter)
    for month, region, order_id, amount in monthly_sales(
        folder, "order_id, total_amount"
    ):
        if amount is not None:
            order_totals[month, region][order_id] += amount
    estimates = collect_rows(sketches.approx_order_value_quantiles(spark, folder))
    assert len(estimates) == 5 * len(order_totals)
    for month, region, percentile, count, value in estimates:
        values = sorted(order_totals[month, region].values())
        assert count == len(values) and value in values
        assert bisect_left(values, value) <= (percentile + 0.5) / 100 * count + 1
        assert bisect_right(values, value) >= (percentile - 0.5) / 100 * count - 1


def test_hot_keys(spark, folder):
    events = run_reference_sql(folder, "SELECT customer_id, product_id FROM raw_events")
    counts = Counter(
        key for event in events for key in zip(("customer_id", "product_id"), event)
    )
    estimates = {
        row[:2]: row[2] for row in collect_rows(sketches.approx_hot_keys(spark, folder))
    }
    hot_keys = {
        key
        for key, n in counts.items()
        if key[1] is not None and n >= len(events) / 100
    }
    assert hot_keys and hot_keys <= set(estimates)
    for key, estimate in estimates.items():
        assert key[1] is not None and counts[key] >= len(events) / 200
        assert estimate == pytest.approx(counts[key], abs=max(1, len(events) / 500))


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 4 THEN -2 ELSE id END AS key"
    (hot_key,) = sketches.find_hot_keys(
        spark.range(1_000_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert hot_key.key_value == -1 and hot_key.estimated_rows == pytest.approx(
        10_000, abs=2000
    )


def test_duplicate_accounts(spark, folder):
    customers = run_reference_sql(
        folder, "SELECT customer_id, region, customer_name FROM accepted_customers"
    )
    normalized = [
        (*account, re.sub(" +", " ", name.lower()).strip(" "))
        for *account, name in customers
    ]
    groups = brute_force.components(
        (a, b)
        for (a, region_a, left), (b, region_b, right) in combinations(normalized, 2)
        if region_a == region_b
        and left
        and right
        and brute_force.within_one_edit(left, right)
    )
    sizes = Counter(groups.values())
    expected = sorted((key, group, sizes[group]) for key, group in groups.items())
    assert (
        expected
        and sorted(collect_rows(accounts.duplicate_accounts(spark, folder))) == expected
    )


def test_browse_rank(spark, folder):
    views = run_reference_sql(
        folder,
        "SELECT customer_id, epoch(event_time), event_id, product_id FROM valid_events "
        "WHERE event_type = 'view' AND product_id IS NOT NULL",
    )
    transitions = [
        (prev[3], curr[3])
        for prev, curr in pairwise(sorted(views))
        if prev[0] == curr[0] and curr[1] - prev[1] <= 1800 and prev[3] != curr[3]
    ]
    out_degree, in_degree = map(Counter, zip(*transitions))
    scores = brute_force.pagerank(Counter(transitions))
    assert sorted(collect_rows(browsing.product_browse_rank(spark, folder))) == [
        (
            product_id,
            out_degree[product_id],
            in_degree[product_id],
            pytest.approx(score, rel=1e-8),
        )
        for product_id, score in scores.items()
    ]
