"""Test the intermediate results materialized during sessionization."""

from __future__ import annotations

from unittest.mock import Mock

from tests.compare import collect_rows
from tillhouse.analytics import browsing
from tillhouse.plans import bronze


def test_materializes_one_row_per_time_bucket_and_counts_distinct_products(
    raw, monkeypatch
):
    materialize_spy = Mock(wraps=browsing.materialize)
    monkeypatch.setattr(browsing, "materialize", materialize_spy)
    products_by_time = {
        "09:55": [None],
        "10:20": range(5, 35),
        "10:40": range(20),
        "15:00": [7, 7, 8],
    }
    views = [
        (time, product)
        for time, products in products_by_time.items()
        for product in products
    ]
    rows = [
        (event_id, 1, f"2024-03-01 {time}:00", "view", product)
        for event_id, (time, product) in enumerate(views)
    ]
    sessions_df = browsing.visits(bronze.valid_events(raw("events", *rows)))

    metrics_df = sessions_df.select(
        "session_number", "event_count", "products", "entry_product_id"
    )
    assert sorted(collect_rows(metrics_df)) == [(1, 51, 35, 5), (2, 3, 2, 7)]
    assert materialize_spy.call_args.args[0].count() == len(products_by_time)
