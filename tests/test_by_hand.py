"""Tie, boundary and null tests for the analyses and audits, using synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from math import nan

import pytest

from tests.compare import collect_rows
from tillhouse.analytics import customers, products, retention
from tillhouse.audits import deliveries, keys, orders, reconciliation, values
from tillhouse.plans import bronze, gold, silver

CUSTOMERS = [
    (1, "Ada", "North", "2024-01-31"),
    (2, "Bo", "North", "2024-01-01"),
    (3, "Cy", "South", "2024-03-01"),
    (4, "Di", "South", None),
]
LAMP, RUG, BALL, BAT = 10, 11, 20, 21
PRODUCTS = [
    (key, "Item", "Home" if key < 20 else "Sports", 1.0)
    for key in (LAMP, RUG, BALL, BAT)
]


def day(month_day: str) -> date:
    return date.fromisoformat(f"2024-{month_day}")


@pytest.fixture
def sold(raw):
    """Return a factory that builds 2024 sales from (order, customer, product, MM-DD, amount) tuples."""

    def make_sales(*rows: tuple):
        paid_rows = (
            (*ids, f"2024-{month_day}", 1, amount, "paid")
            for *ids, month_day, amount in rows
        )
        dimension_dfs = raw("customers", *CUSTOMERS), raw("products", *PRODUCTS)
        return silver.build_sales(raw("orders", *paid_rows), *dimension_dfs)

    return make_sales


@pytest.fixture
def tracked(raw):
    """Return a factory that builds valid 2024 events from (id, customer, time, type, product) tuples."""
    return lambda *rows: bronze.valid_events(
        raw(
            "events",
            *(
                (event_id, customer_id, f"2024-{time}", *rest)
                for event_id, customer_id, time, *rest in rows
            ),
        )
    )


def test_best_sellers_break_ties_by_id_and_shares_include_products_outside_top_n(sold):
    sales_df = sold(
        (1, 1, RUG, "03-01", 10), (1, 1, LAMP, "03-31", 10), (1, 1, BALL, "03-01", None)
    )
    assert sorted(collect_rows(products.rank_best_sellers(sales_df, 1))) == [
        (202403, "North", "Home", 1, LAMP, 10, 1, 0.5),
        (202403, "North", "Sports", 1, BALL, 0, 1, None),
    ]


def test_abc_class_ends_at_cumulative_share_threshold(sold):
    revenues = {LAMP: 40, RUG: 40, BALL: 15, BAT: 5}
    sales_df = sold(*((1, 1, key, "03-01", amount) for key, amount in revenues.items()))
    assert [
        row[2:] for row in sorted(collect_rows(products.assign_abc_classes(sales_df)))
    ] == [
        (1, 40, "A"),
        (2, 80, "A"),
        (3, 95, "B"),
        (4, 100, "C"),
    ]


def test_unsold_products_count_only_sales_and_views_within_period(raw, sold, tracked):
    sales_df = sold(
        (1, 1, LAMP, "03-01", 1), (1, 1, RUG, "03-02", 1), (1, 1, BALL, "04-01", 1)
    )
    events_df = tracked(
        (1, 1, "03-31 23:59:59", "view", BAT), (2, 1, "04-01 00:00:00", "view", BAT)
    )
    products_df = raw("products", *PRODUCTS)
    period = (day("03-02"), day("03-31"))
    assert sorted(
        collect_rows(
            products.find_unsold_products(products_df, sales_df, events_df, *period)
        )
    ) == [
        (LAMP, "Home", day("03-01"), 30, 0),
        (BALL, "Sports", None, None, 0),
        (BAT, "Sports", None, None, 1),
    ]


def test_tied_buyers_share_lower_rfm_score(sold):
    last_purchases = [
        (1, "03-01", None),
        (2, "03-01", 5),
        (3, "03-09", 5),
        (4, "03-10", 9),
    ]
    sales_df = sold(
        *(
            (customer_id, customer_id, LAMP, month_day, amount)
            for customer_id, month_day, amount in last_purchases
        )
    )
    scores = [
        row[4:] for row in sorted(collect_rows(customers.compute_rfm_scores(sales_df)))
    ]
    assert scores == [(1, 1, 1), (1, 1, 2), (3, 1, 2), (4, 1, 4)]


def test_cohorts_use_calendar_months_and_exclude_sales_before_signup(raw, sold):
    purchases = [(1, "01-31"), (1, "02-01"), (2, "02-29"), (3, "02-29"), (4, "02-29")]
    sales_df = sold(
        *((1, customer_id, LAMP, month_day, 10) for customer_id, month_day in purchases)
    )
    assert sorted(
        collect_rows(retention.build_cohorts(raw("customers", *CUSTOMERS), sales_df))
    ) == [
        (202401, 0, 2, 1, 0.5, 10, 10),
        (202401, 1, 2, 2, 1, 20, 30),
    ]


def test_segment_changes_at_exact_spend_and_order_count_thresholds(sold):
    high_value_rows = [(1, 1, LAMP, "01-31", 49999.99), (2, 1, LAMP, "02-01", 0.01)]
    regular_rows = [(order_id, 2, LAMP, "02-29", None) for order_id in (3, 4, 5)]
    assert sorted(
        collect_rows(
            retention.count_segment_transitions(
                sold(*high_value_rows, *regular_rows), 202401, 202402
            )
        )
    ) == [
        (202401, "none", "new_or_low_activity", 1),
        (202402, "new_or_low_activity", "high_value", 1),
        (202402, "none", "regular", 1),
    ]


def test_same_day_orders_are_not_repurchases(sold):
    purchases = [(1, "03-01"), (1, "03-02"), (1, "03-06"), (3, "03-01"), (3, "03-01")]
    sales_df = sold(
        *(
            (order_id, customer_id, LAMP, month_day, 1)
            for order_id, (customer_id, month_day) in enumerate(purchases)
        )
    )
    assert sorted(collect_rows(retention.summarize_repurchase_intervals(sales_df))) == [
        ("North", 1, 1, 2, 2.5, 1, 4),
        ("South", 1, 0, 0, None, None, None),
    ]


def test_activity_breaks_category_ties_by_name_and_includes_inactive_customers(
    raw, sold, tracked
):
    sales_df = sold((1, 1, BALL, "03-01", 5), (1, 1, LAMP, "03-02", 5))
    events_df = tracked(
        (1, 1, "03-01 23:59:59", "view", None), (2, 1, "03-02 00:00:00", "View", BAT)
    )
    activity_df = customers.build_customer_activity(
        raw("customers", *CUSTOMERS[:2]), sales_df, events_df
    )
    assert sorted(collect_rows(activity_df)) == [
        (1, 1, 10, day("03-01"), day("03-02"), "Home", 1, 0, 2, datetime(2024, 3, 2)),
        (2, 0, 0, None, None, None, 0, 0, 0, None),
    ]


def test_column_profile_distinguishes_nulls_from_blanks(raw):
    products_df = raw(
        "products", (1, "", None, nan), (2, "  ", None, nan), (2, "é😀x", None, None)
    )
    assert sorted(collect_rows(values.profile_columns(products_df))) == [
        ("base_price", 3, 1, 2, 1, 2, None),
        ("category", 3, 3, 0, 0, 0, None),
        ("product_id", 3, 0, 0, 2, 2, None),
        ("product_name", 3, 0, 2, 3, 1, 3),
    ]


def test_normalizes_labels_to_most_frequent_spelling_and_breaks_ties_by_sort_order(raw):
    labels = ["décor ", "Décor", "Décor", "home", "Home", None]
    products_df = raw(
        "products", *((key, "Item", label, 1.0) for key, label in enumerate(labels))
    )
    orders_df = raw(
        "orders", *((1, 1, key, "2024-03-01", 1, 1.0, "paid") for key in range(6))
    )
    sales_df = silver.build_sales(
        orders_df,
        raw("customers", *CUSTOMERS),
        values.normalize_labels(products_df, "category"),
    )
    daily_sales_df = gold.daily_sales(sales_df).select(
        "category", "orders_count", "gmv"
    )
    assert sorted(collect_rows(daily_sales_df)) == [("Décor", 1, 3), ("Home", 1, 2)]


def test_baseline_status_mix_has_no_drift(raw):
    statuses = ["paid"] * 22 + ["cancelled"] * 2 + ["refunded", "PAID", None]
    rows = [(1, 1, LAMP, "2024-03-01", 1, 1.0, status) for status in statuses]
    rows += [
        (1, 1, 99, "2024-03-01", 1, 1.0, "pending"),
        (1, 1, LAMP, "soon", 1, 1.0, "paid"),
    ]
    assert set(
        collect_rows(
            orders.compute_status_mix(raw("orders", *rows), raw("products", *PRODUCTS))
        )
    ) == {
        (202403, "Home", 22, 2, 1, 2, 0.12, 0),
        (202403, None, 0, 0, 0, 1, None, None),
    }


def test_distinguishes_exact_duplicates_from_conflicts_and_ignores_null_keys(raw):
    duplicate_row = (1, None, "noon", "view", None)
    conflicting_row = (2, 1, "noon", "view", LAMP)
    events_df = raw(
        "events",
        duplicate_row,
        duplicate_row,
        conflicting_row,
        (*conflicting_row[:4], RUG),
        *[(None, *duplicate_row[1:])] * 2,
    )
    assert sorted(collect_rows(keys.find_duplicate_keys(events_df, "event_id"))) == [
        (1, 2, 1),
        (2, 2, 2),
    ]


def test_row_with_two_rejection_reasons_is_not_recoverable_by_single_fix(raw):
    customers_df = raw(
        "customers", (1, None, "North", None), (2, None, None, None), (3, "", "", None)
    )
    rejected_df = bronze.get_rejected_rows("customers", customers_df).selectExpr(
        "'customers' AS dataset", "reasons"
    )
    assert sorted(collect_rows(deliveries.count_rejection_reasons(rejected_df))) == [
        ("customers", "null_customer_name", 2, 1),
        ("customers", "null_region", 1, 0),
    ]


def test_only_exact_duplicates_overstate_daily_sales(raw):
    amounts = [10.0, 10.0, 10.01, None, None]
    orders_df = raw(
        "orders", *((1, 1, LAMP, "2024-03-01", 1, amount, "paid") for amount in amounts)
    )
    input_dfs = orders_df, raw("customers", *CUSTOMERS), raw("products", *PRODUCTS)
    (impact,) = keys.compute_duplicate_impact(
        silver.build_sales(*input_dfs), keys.build_deduplicated_sales(*input_dfs)
    ).collect()
    assert (impact.sale_rows, impact.kept_rows, impact.overstated) == (5, 3, 10)


def test_purchase_event_at_midnight_belongs_to_next_day(sold, tracked):
    order_lines = [(1, LAMP), (1, LAMP), (2, RUG), (3, BALL), (4, BALL)]
    event_times = {
        LAMP: "03-01 23:59:59",
        RUG: "03-02 00:00:00",
        BALL: "03-01 00:00:00",
    }
    sales_df = sold(
        *((order_id, 1, product_id, "03-01", 1) for order_id, product_id in order_lines)
    )
    events_df = tracked(
        *(
            (product_id, 1, time, "purchase", product_id)
            for product_id, time in event_times.items()
        )
    )
    assert sorted(
        collect_rows(reconciliation.find_tracking_mismatches(sales_df, events_df))
    ) == [
        (day("03-01"), 1, RUG, 1, 0, "untracked"),
        (day("03-01"), 1, BALL, 2, 1, "count_differs"),
        (day("03-02"), 1, RUG, 0, 1, "no_sale"),
    ]
