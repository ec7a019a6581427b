from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.compare import row_multiset, collect_rows
from tests.shops import CLEAN_DATASETS, data_files, write_exports
from tillhouse.plans import bronze, gold, reports, silver
from tillhouse.plans.daily_run import STAGES, DailyRun, inventory, load_redelivery
from tillhouse.plans.journal import Journal
from tillhouse.quality.checks import QualityError, read_gate_report
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    BRONZE,
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    ORDER_QUARANTINE,
    PRODUCT_PERFORMANCE,
    REJECTED,
    SALES,
)
from tillhouse.storage.lock import LakeBusyError
from tillhouse.storage.serving import CatalogServingLayer


@pytest.fixture(scope="module")
def finished(spark, clean_exports) -> DailyRun:
    """Return a completed strict run on clean data. It is shared, so tests must not modify its tables."""
    lake = Lake.scratch(spark)
    run = DailyRun(clean_exports, lake, CatalogServingLayer.private(lake), strict=True)
    run.run("first")
    return run


def stored_files(lake: Lake) -> set:
    tables = [*BRONZE.values(), SALES, *gold.MARTS]
    return set().union(*(data_files(lake, table) for table in tables))


def test_daily_sales_match_expected_values(finished):
    assert sorted(collect_rows(finished.serving.read(DAILY_SALES))) == [
        (
            date(2024, 3, 1),
            "North",
            "Home",
            2,
            1,
            2,
            Decimal("49000.01"),
            Decimal("24500.01"),
        ),
        (
            date(2024, 3, 1),
            "North",
            "Sports",
            1,
            1,
            2,
            Decimal("899.98"),
            Decimal("899.98"),
        ),
        (
            date(2024, 3, 2),
            "North",
            "Home",
            1,
            1,
            1,
            Decimal("100.00"),
            Decimal("100.00"),
        ),
        (
            date(2024, 3, 2),
            "North",
            "Sports",
            1,
            1,
            5,
            Decimal("50000.00"),
            Decimal("50000.00"),
        ),
        (
            date(2024, 4, 3),
            "South",
            "Home",
            2,
            1,
            4,
            Decimal("400.46"),
            Decimal("200.23"),
        ),
    ]


def test_customer_segments_match_expected_values(finished):
    segments = finished.serving.read(CUSTOMER_SEGMENTS).drop("customer_name", "region")
    assert sorted(collect_rows(segments)) == [
        (1, 3, Decimal("49999.99"), Decimal("16666.66"), "regular"),
        (2, 1, Decimal("50000.00"), Decimal("50000.00"), "high_value"),
        (5_000_000_000, 2, Decimal("400.46"), Decimal("200.23"), "new_or_low_activity"),
    ]


def test_product_performance_matches_expected_values(finished):
    assert sorted(collect_rows(finished.serving.read(PRODUCT_PERFORMANCE))) == [
        (10, "Lamp", "Home", 5, 7, Decimal("49500.47"), 2),
        (20, "Ball", "Sports", 2, 7, Decimal("50899.98"), 2),
    ]


def test_report_rows_are_sorted(finished):
    listing = reports.sales_listing(finished.serving.read(DAILY_SALES)).collect()
    assert [row.position for row in listing] == [1, 2, 3, 4, 5]
    assert [row.category for row in listing] == [
        "Home",
        "Sports",
        "Sports",
        "Home",
        "Home",
    ]
    segments = reports.segment_totals(
        finished.serving.read(CUSTOMER_SEGMENTS)
    ).collect()
    assert [row.segment for row in segments] == [
        "high_value",
        "regular",
        "new_or_low_activity",
    ]
    categories = reports.category_totals(
        finished.serving.read(PRODUCT_PERFORMANCE)
    ).collect()
    assert [row.category for row in categories] == ["Sports", "Home"]


def test_revenue_totals_match_across_layers(finished):
    totals = [
        row.money_total for row in inventory(finished.lake, finished.serving).collect()
    ]
    assert [total for total in totals if total] == [Decimal("100400.45")] * 7


def test_rerun_skips_completed_stages(finished):
    files_before = stored_files(finished.lake)
    journal = finished.run("first")
    assert [journal.attempts(stage) for stage in STAGES] == [1, 1, 1, 1]
    assert stored_files(finished.lake) == files_before


def test_bronze_quality_failure_retries_once_and_blocks_downstream_stages(
    spark, finished, tmp_path
):
    with_zero_price = [*CLEAN_DATASETS["products"], (30, "Gift", "Home", 0.0)]
    exports = Exports(
        spark, write_exports(tmp_path, **CLEAN_DATASETS | {"products": with_zero_price})
    )
    files_before = stored_files(finished.lake)
    with pytest.raises(QualityError, match="^products.base_price must be positive$"):
        replace(finished, exports=exports).run("broken")
    journal = Journal(finished.lake, "broken")
    assert [journal.attempts(stage) for stage in STAGES] == [1, 2, 0, 0]
    assert stored_files(finished.lake) == files_before
    assert (
        read_gate_report(finished.lake, "bronze").filter("stops_run").first().position
        == 20
    )


def test_strict_silver_load_fails_on_unpaid_orphan_order(finished, raw):
    orders = raw(
        "orders",
        *CLEAN_DATASETS["orders"],
        (107, 9, 10, "2024-03-01", 1, 5.0, "cancelled"),
    )
    dimensions = finished.exports.read_all("customers", "products")
    files_before = stored_files(finished.lake)
    with pytest.raises(
        QualityError, match="^orders.customer_id contains values missing in parent"
    ):
        silver.load_strictly(finished.lake, orders, **dimensions)
    assert stored_files(finished.lake) == files_before


def test_batch_without_sales_leaves_silver_unchanged(finished, raw):
    orders = raw("orders", (107, 1, 10, "2024-03-01", 1, 5.0, "cancelled"))
    files_before = stored_files(finished.lake)
    with pytest.raises(QualityError, match="^silver_orders is empty$"):
        silver.load(
            finished.lake, orders, **finished.exports.read_all("customers", "products")
        )
    assert stored_files(finished.lake) == files_before


def test_gold_quality_failure_publishes_no_marts(finished):
    sales = finished.lake.read(SALES).replace("South", None, "region")
    files_before = stored_files(finished.lake)
    with pytest.raises(QualityError, match="^daily_sales.region contains null values$"):
        gold.publish(finished.lake, sales)
    with pytest.raises(QualityError, match="^silver_orders is empty$"):
        gold.publish(finished.lake, sales.limit(0))
    assert stored_files(finished.lake) == files_before


def test_decimal_overflow_reports_failed_rule(finished, raw):
    large_orders = raw(
        "orders", *((n, 1, 10, "2024-03-01", 1, 6e15, "paid") for n in range(2))
    )
    sales = silver.build_sales(
        large_orders, **finished.exports.read_all("customers", "products")
    )
    with pytest.raises(
        QualityError, match=r"^daily_sales.gmv must fit decimal\(18,2\)$"
    ):
        gold.publish(finished.lake, sales)


def test_all_reports_are_sorted_and_have_equal_totals(finished):
    rows = reports.all_reports(finished.serving).collect()
    assert [row.position for row in rows] == [1, 2, 3, 4, 5, 1, 2, 3, 1, 2]
    totals = {
        sum(row.revenue for row in rows if row.report == name)
        for name in reports.REPORTS
    }
    assert totals == {Decimal("100400.45")}


def test_lake_lock_prevents_concurrent_runs(spark, finished):
    with Lake(spark, finished.lake.root.path).locked(), pytest.raises(LakeBusyError):
        finished.run()


def test_empty_dataset_fails_bronze_load_before_any_write(lake, clean_exports, raw):
    with pytest.raises(QualityError, match="^events is empty$"):
        bronze.load(lake, clean_exports.read_all(*BRONZE) | {"events": raw("events")})
    assert not any(lake.exists(table) for table in BRONZE.values())


def test_rejected_rows_keep_their_raw_values_and_all_reasons(lake, raw):
    bronze.load(
        lake,
        {
            "events": raw(
                "events", *CLEAN_DATASETS["events"], (3, None, "noon", "view", 10)
            )
        },
    )
    rejected = collect_rows(lake.read(REJECTED["events"]))
    assert rejected == [
        (3, None, "noon", "view", 10, "null_customer_id,null_event_time")
    ]


def test_full_load_drops_partitions_missing_from_source(lake, clean_exports, raw):
    dimensions = clean_exports.read_all("customers", "products")
    silver.load(lake, raw("orders", *CLEAN_DATASETS["orders"]), **dimensions)
    silver.load(lake, raw("orders", *CLEAN_DATASETS["orders"][:5]), **dimensions)
    assert lake.partitions(SALES) == ["2024-03-01", "2024-03-02"]


def test_redelivery_is_idempotent_and_preserves_other_partitions(lake, odd_exports):
    bronze.load(lake, odd_exports.read_all(*silver.INPUTS))
    silver.load(lake, **bronze.read_datasets(lake, *silver.INPUTS))
    files_before = data_files(lake, SALES, "2024-02")
    quarantined = row_multiset(
        lake.read(ORDER_QUARANTINE).filter("order_date = '2024-02-29'")
    )

    snapshots = []
    for _ in range(2):
        load_redelivery(lake, odd_exports.read("order_redelivery"))
        snapshots.append(
            [
                row_multiset(lake.read(table))
                for table in (SALES, ORDER_QUARANTINE, *gold.MARTS)
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert files_before and data_files(lake, SALES, "2024-02") == files_before
    assert quarantined and quarantined <= row_multiset(lake.read(ORDER_QUARANTINE))


def test_every_paid_row_is_a_sale_or_quarantined(odd_exports):
    inputs = odd_exports.read_all(*silver.INPUTS)
    quarantined_count = (
        silver.get_invalid_orders(**inputs).filter("status = 'paid'").count()
    )
    paid_count = inputs["orders"].filter("status = 'paid'").count()
    assert 0 < quarantined_count == paid_count - silver.build_sales(**inputs).count()
