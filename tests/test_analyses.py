"""Boundary tests for the analyses and audits, using synthetic rows and hand-computed results."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import collect_rows
from tests.shops import CLEAN_DATASETS
from tillhouse.analytics import attribution, browsing, prices, retention
from tillhouse.audits import deliveries, keys, lateness
from tillhouse.audits import orders as order_audits
from tillhouse.maintenance import backfill
from tillhouse.plans import bronze, gold, silver

LAMP, BALL = 10, 20
MARCH = "2024-03-01"


@pytest.fixture
def records(raw):
    return raw("customers", *CLEAN_DATASETS["customers"]), raw(
        "products", *CLEAN_DATASETS["products"]
    )


@pytest.fixture
def paid(raw):
    """Return a factory that builds one customer's paid orders from (product, date, quantity, amount) tuples."""
    return lambda *rows: raw(
        "orders", *((n, 1, *row, "paid") for n, row in enumerate(rows))
    )


@pytest.fixture
def tracked(raw):
    """Return a factory that builds one customer's LAMP events from (time, type) tuples in arrival order."""

    def make_events(*steps: tuple[str, str]):
        rows = (
            (n, 1, f"2024-03-{time}", event_type, LAMP)
            for n, (time, event_type) in enumerate(steps)
        )
        return bronze.valid_events(raw("events", *rows))

    return make_events


def test_gap_equal_to_timeout_does_not_split_session(tracked):
    events_df = tracked(
        ("01 23:45:00", "view"), ("02 00:15:00", "view"), ("02 00:45:01", "view")
    )
    sessions_df = browsing.visits(events_df).select(
        "session_number", "event_count", "products"
    )
    assert sorted(collect_rows(sessions_df)) == [(1, 2, 1), (2, 1, 1)]


@pytest.mark.parametrize(
    ("bought_at", "purchased"),
    [("01 10:59:59", 0), ("02 10:00:00", 1), ("02 10:00:01", 0)],
)
def test_funnel_counts_purchase_after_cart_within_one_day_of_view(
    tracked, records, bought_at, purchased
):
    steps = (
        ("01 10:00:00", "view"),
        ("01 11:00:00", "add_to_cart"),
        (bought_at, "purchase"),
    )
    funnel_rows = collect_rows(browsing.build_funnel(tracked(*steps), records[1]))
    assert funnel_rows == [(date(2024, 3, 1), "Home", 1, 1, purchased, purchased)]


def test_cart_is_abandoned_only_after_24_hours(tracked, records):
    cart_events = [
        (time, "add_to_cart") for time in ("01 09:59:59", "01 10:00:00", "02 11:00:00")
    ]
    abandoned_df = browsing.find_abandoned_carts(
        tracked(*cart_events, ("02 10:00:00", "purchase")), records[1]
    )
    assert collect_rows(abandoned_df.select("event_id", "next_purchase_time")) == [
        (0, datetime(2024, 3, 2, 10))
    ]


def test_lateness_is_measured_against_running_max_event_time(tracked):
    events_df = tracked(
        ("01 12:00:00", "view"), ("01 11:59:00", "view"), ("01 10:59:59", "view")
    )
    assert collect_rows(lateness.compute_daily_lateness(events_df)) == [
        (date(2024, 3, 1), 3, 1, 1, 0, 3601)
    ]


def test_active_buyer_is_counted_once_per_window(paid, records):
    days = ("2024-03-01", "2024-03-02", "2024-03-31")
    sales_df = silver.build_sales(
        paid(*((LAMP, day, 1, 1.0) for day in days)), *records
    )
    active = {
        day.day: counts
        for _, day, *counts in collect_rows(retention.count_active_buyers(sales_df))
    }
    assert (active[1], active[2]) == ([1, 1, 1, 1], [1, 1, 1, 0])
    assert (active[8], active[9], active[29]) == (
        [0, 1, 1, 0],
        [0, 0, 1, 0],
        [0, 0, 1, 0],
    )
    assert 30 not in active


def test_revenue_bridge_components_sum_to_total(paid, records):
    orders_df = paid(
        (LAMP, "2024-02-10", 2, 200.0),
        (LAMP, "2024-03-10", 3, 330.0),
        (BALL, "2024-02-10", 1, 50.0),
    )
    sales_df = silver.build_sales(orders_df, *records)
    march = date(2024, 3, 1)
    assert sorted(
        collect_rows(prices.decompose_revenue_changes(sales_df, march, march))
    ) == [
        (202403, "Home", 200, 0, 0, 100, 30, 0, 330),
        (202403, "Sports", 50, 0, -50, 0, 0, 0, 0),
    ]


def test_constant_price_has_no_price_effect_despite_nulls(paid, records):
    february_rows = [(LAMP, "2024-02-10", 3, 100.0), (LAMP, "2024-02-11", 5, None)]
    orders_df = paid(
        *february_rows, (LAMP, MARCH, 300, 10_000.0), (LAMP, MARCH, None, 7.0)
    )
    sales_df = silver.build_sales(orders_df, *records)
    march = date(2024, 3, 1)
    bridge_rows = collect_rows(prices.decompose_revenue_changes(sales_df, march, march))
    assert bridge_rows == [(202403, "Home", 100, 0, 0, 9900, 0, 7, 10_007)]


def test_demand_is_compared_across_gap_in_price_history(paid, records, raw):
    changes = [
        (2, "upsert", 100.001),
        (3, "upsert", 1.0),
        (3, "delete", None),
        (5, "upsert", 50.0),
    ]
    change_log = [
        (n, datetime(2024, 3, d), operation, LAMP, "L", "H", price)
        for n, (d, operation, price) in enumerate(changes)
    ]
    march_1, march_2, march_5 = (date(2024, 3, day) for day in (1, 2, 5))
    orders_df = paid(
        (LAMP, MARCH, 1, 100.0),
        (LAMP, "2024-03-04", 9, 9.0),
        (LAMP, str(march_5), 2, None),
    )
    intervals_df = prices.build_price_intervals(
        records[1], raw("product_changes", *change_log), march_1, march_5
    )
    assert sorted(
        collect_rows(
            prices.compute_demand_by_price(
                silver.build_sales(orders_df, *records), intervals_df
            )
        )
    ) == [
        (LAMP, march_1, march_2, 100, 1, 100, 0.5, None, None),
        (LAMP, march_5, march_5, 50, 2, 0, 2, 0.5, 4),
    ]


def test_attributes_sales_to_views_within_seven_day_window(paid, records, raw):
    views = [
        (n, 1, f"{MARCH} 23:59:59", "view", product_id)
        for n, product_id in enumerate([LAMP, BALL, BALL])
    ]
    orders_df = paid(
        (LAMP, "2024-02-29", 1, 1.0),
        (LAMP, "2024-03-07", 1, 90.0),
        (LAMP, "2024-03-08", 1, 4.0),
    )
    sales_df = silver.build_sales(orders_df, *records)
    events_df = bronze.valid_events(raw("events", *views * 2))
    attributed_rows = collect_rows(
        attribution.attribute_sales_to_views(sales_df, events_df, days_before=6)
    )
    assert sorted(attributed_rows) == [(LAMP, 1, 30, 0, 5), (BALL, 2, 0, 60, 0)]


def test_redelivery_diff_counts_duplicate_rows_individually(raw, records):
    retained_row = CLEAN_DATASETS["orders"][2]
    removed_row = CLEAN_DATASETS["orders"][3]
    orphan_row = (7, 99, LAMP, MARCH, 1, 500.0, "paid")
    old_df = raw("orders", retained_row, retained_row, removed_row)
    new_df = raw("orders", retained_row, orphan_row)
    diff_df = deliveries.diff_sales_by_day(
        *(silver.build_sales(df, *records) for df in (old_df, new_df))
    )
    cent = Decimal("0.01")
    assert sorted(collect_rows(diff_df)) == [
        (date(2024, 3, 1), 1, 1, 0, cent, cent, 0, -cent, False),
        (date(2024, 3, 2), 0, 1, 0, 0, 100, 0, -100, True),
    ]


def test_backfill_gmv_change_matches_redelivery_diff(spark, odd_shop):
    gmv_changes = Counter()
    for sign, query in ((1, backfill.backfill_days), (-1, gold.gold_daily_sales)):
        for day, gmv in collect_rows(
            query(spark, odd_shop).select("order_date", "gmv")
        ):
            gmv_changes[day] += sign * (gmv or 0)
    diff_df = deliveries.redelivery_diff(spark, odd_shop).select(
        "order_date", "gmv_change"
    )
    assert Counter(dict(collect_rows(diff_df))) == gmv_changes != Counter()


def test_loss_outliers_flag_twelve_lost_orders_but_not_one(raw):
    statuses_by_product = {1: ["refunded"], 2: ["cancelled"] * 12, 3: ["paid"] * 87}
    rows = [
        (n, 1, key, MARCH, 1, 1.0, s)
        for key, product_statuses in statuses_by_product.items()
        for n, s in enumerate(product_statuses)
    ]
    products_df = raw(
        "products", *((key, "Item", None, 1.0) for key in statuses_by_product)
    )
    outliers_df = order_audits.find_loss_outliers(
        raw("orders", *rows, *rows[:1] * 20), products_df, 0.1
    )
    assert collect_rows(outliers_df) == [
        (2, None, 12, 12, 0.13, pytest.approx(0.13**12, abs=0, rel=1e-9))
    ]


def test_order_id_conflicts_only_when_customer_or_date_differs(raw):
    reused_id_row = (101, 2, LAMP, "2024-03-01", 1, 1.0, "paid")
    malformed_row = (102, None, BALL, "soon", 1, 1.0, "paid")
    conflicts_df = keys.find_conflicting_order_ids(
        raw("orders", *CLEAN_DATASETS["orders"], reused_id_row, malformed_row)
    )
    assert collect_rows(conflicts_df) == [
        (101, 2, 2, date(2024, 3, 1), date(2024, 3, 1))
    ]
