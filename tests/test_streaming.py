"""Test that streaming results match batch results regardless of micro-batch boundaries."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.compare import row_multiset, collect_rows
from tillhouse.plans import silver
from tillhouse.sources.exports import read_file_stream
from tillhouse.storage.files import Location
from tillhouse.storage.layout import (
    DAILY_SALES,
    ORDER_QUARANTINE,
    SALES,
)
from tillhouse.streaming.customers import (
    read_current_customers,
    start_customer_cdc_stream,
)
from tillhouse.streaming.orders import (
    CustomerSegmentsView,
    DailySalesView,
    start_order_stream,
)

DIRTY_DATASETS = shops.generate_dirty_datasets(seed=7)
ORDER_VIEWS = [DailySalesView(), CustomerSegmentsView()]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per batch and reads the input directory as a stream."""

    def write_batches(dataset: str, *batches: list[tuple]):
        input_dir = str(tmp_path / "inbox")
        for rows in batches:
            shops.create_export_df(spark, dataset, rows).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        return read_file_stream(spark, input_dir, dataset, files_per_batch=1)

    return write_batches


def split_into_batches(rows: list[tuple]) -> list[list[tuple]]:
    return [[], rows[0::3], rows[1::3], [], rows[2::3]]


def assert_views_match(lake, views, sales_df) -> None:
    for view in views:
        assert row_multiset(lake.read(view.table)) == row_multiset(view.build(sales_df))


def test_order_stream_matches_batch_results(lake, deliver, odd_exports):
    inputs = odd_exports.read_all(*silver.INPUTS)
    stream_df = deliver("orders", *split_into_batches(DIRTY_DATASETS["orders"]))
    start_order_stream(
        lake=lake, views=ORDER_VIEWS, **inputs | {"orders": stream_df}
    ).awaitTermination()
    assert row_multiset(lake.read(SALES)) == row_multiset(silver.build_sales(**inputs))
    assert row_multiset(lake.read(ORDER_QUARANTINE)) == row_multiset(
        silver.get_invalid_orders(**inputs)
    )
    assert_views_match(lake, ORDER_VIEWS, silver.build_sales(**inputs))


def test_out_of_order_upsert_does_not_restore_deleted_customer(lake, deliver, raw):
    snapshot_df = raw(
        "customers", (1, "Ada Orlo", "North", None), (2, "Bo Venn", "North", None)
    )
    for change in [
        (1, datetime(2024, 3, 2), "delete", 1, None, None, None),
        (2, datetime(2024, 3, 1), "upsert", 1, "Ada Orlo", "South", None),
    ]:
        start_customer_cdc_stream(
            deliver("customer_changes", [change]), lake, snapshot_df
        ).awaitTermination()
    assert collect_rows(read_current_customers(lake)) == [
        (2, "Bo Venn", "North", None, None)
    ]


@pytest.mark.parametrize("stop_at", ["draft.json", "last_batch", "published"])
def test_restart_after_mid_batch_failure_writes_rows_exactly_once(
    lake, deliver, clean_exports, monkeypatch, stop_at
):
    dimensions = clean_exports.read_all("customers", "products")
    orders = shops.CLEAN_DATASETS["orders"]
    original_write_text = Location.write_text

    def run_stream(*batches):
        stream_df = deliver("orders", *batches)
        start_order_stream(
            stream_df, lake, views=ORDER_VIEWS, **dimensions
        ).awaitTermination()

    def failing_write_text(self, text):
        if self.path.endswith(stop_at):
            raise OSError("stopped by the test")
        original_write_text(self, text)

    run_stream(orders[:1])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "write_text", failing_write_text)
        run_stream(orders[1:])
    run_stream()
    assert row_multiset(lake.read(SALES)) == row_multiset(
        silver.build_sales_from_exports(clean_exports)
    )
    assert_views_match(
        lake, ORDER_VIEWS, silver.build_sales_from_exports(clean_exports)
    )


def test_new_view_is_backfilled_then_updated_incrementally(
    lake, deliver, clean_exports
):
    dimensions = clean_exports.read_all("customers", "products")
    orders = shops.CLEAN_DATASETS["orders"]

    def run_stream(rows, views):
        start_order_stream(
            deliver("orders", rows), lake, views=views, **dimensions
        ).awaitTermination()

    run_stream(orders[:3], [])
    run_stream(orders[3:5], ORDER_VIEWS)
    march_files = shops.data_files(lake, DAILY_SALES)
    run_stream(orders[5:], ORDER_VIEWS)
    assert len(march_files) == 2 and march_files < shops.data_files(lake, DAILY_SALES)
    assert_views_match(
        lake, ORDER_VIEWS, silver.build_sales_from_exports(clean_exports)
    )


def test_reset_checkpoint_is_rejected_and_new_stream_ingests_rows(
    spark, lake, deliver, clean_exports, raw, tmp_path
):
    dimensions = clean_exports.read_all("customers", "products")
    orders = shops.CLEAN_DATASETS["orders"]
    start_order_stream(
        deliver("orders", orders[:3]), lake, **dimensions
    ).awaitTermination()
    checkpoint = shops.local_path(lake, "_streams/orders/checkpoint")
    checkpoint.rename(checkpoint.with_name("mislaid"))
    raw("orders", *orders[3:]).write.parquet(str(tmp_path / "later"))
    new_stream_df = read_file_stream(spark, str(tmp_path / "later"), "orders")

    with pytest.raises(StreamingQueryException, match="was reset after batch 0"):
        start_order_stream(new_stream_df, lake, **dimensions).awaitTermination()
    start_order_stream(
        new_stream_df, lake, **dimensions, name="later_orders"
    ).awaitTermination()
    assert row_multiset(lake.read(SALES)) == row_multiset(
        silver.build_sales_from_exports(clean_exports)
    )
