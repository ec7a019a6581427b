"""Test that maintenance jobs produce the same lake as a full rebuild from the corrected inputs."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import row_multiset, collect_rows
from tests.shops import CLEAN_DATASETS, data_files, local_path
from tillhouse.audits.reconciliation import reconcile
from tillhouse.maintenance import (
    backfill,
    compaction,
    erasure,
    expiry,
    order_changes,
    records,
    recovery,
)
from tillhouse.plans import bronze, gold, silver
from tillhouse.plans.daily_run import DailyRun
from tillhouse.quality.checks import QualityError
from tillhouse.sources.sample import SampleShop
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    BRONZE,
    DAILY_SALES,
    MIRROR_ORDERS,
    ORDER_QUARANTINE,
    SALES,
    SEGMENT_CHANGES,
)
from tillhouse.storage.serving import CatalogServingLayer
from tillhouse.storage.updates import staged_update

NOON = datetime(2024, 4, 5, 12)


def populate_lake(lake, orders, customers, products) -> None:
    silver.load(lake, orders, customers, products)
    gold.publish(lake, lake.read(SALES))


def assert_marts_match_silver(lake) -> None:
    for table, mart in gold.MARTS.items():
        assert row_multiset(lake.read(table)) == row_multiset(
            mart.build(lake.read(SALES))
        )


def assert_equals_rebuild(lake, *inputs) -> None:
    assert row_multiset(lake.read(SALES)) == row_multiset(silver.build_sales(*inputs))
    assert row_multiset(lake.read(ORDER_QUARANTINE)) == row_multiset(
        silver.get_invalid_orders(*inputs)
    )
    assert_marts_match_silver(lake)


@pytest.fixture
def odd_inputs(odd_exports):
    return tuple(odd_exports.read_all(*silver.INPUTS).values())


@pytest.fixture
def clean_inputs(clean_exports):
    return tuple(clean_exports.read_all(*silver.INPUTS).values())


def test_backfill_overwrites_only_partitions_in_date_range(
    lake, odd_exports, odd_inputs
):
    orders, *dimensions = odd_inputs
    corrected = odd_exports.read("order_redelivery")
    populate_lake(lake, *odd_inputs)
    unaffected_files = data_files(lake, SALES, "2024-03-07") | data_files(
        lake, DAILY_SALES, "2024-03-07"
    )
    for _ in range(2):
        backfill.backfill(
            lake, date(2024, 3, 25), date(2024, 4, 1), corrected, *dimensions
        )

    in_range = F.col("order_date").between("2024-03-25", "2024-04-01").eqNullSafe(True)
    assert_equals_rebuild(
        lake, orders.filter(~in_range).union(corrected.filter(in_range)), *dimensions
    )
    assert "2024-03-27" not in lake.partitions(SALES) + lake.partitions(DAILY_SALES)
    assert unaffected_files and all(file.exists() for file in unaffected_files)


def test_order_changes_rewrite_only_affected_partitions(lake, clean_inputs, raw):
    populate_lake(lake, *clean_inputs)
    order_changes.mirror_orders(lake, clean_inputs[0])
    tables = (SALES, DAILY_SALES, MIRROR_ORDERS)
    unaffected_files = {
        f
        for table in tables
        for f in data_files(lake, table)
        if "2024-04" not in str(f)
    }
    changes = raw(
        "order_changes",
        (1, NOON, "delete", 104, None, 10, None, None, None, None),
        (2, NOON, "upsert", 105, 2, 10, "2024-05-01", 3, 300.0, "paid"),
    )
    order_changes.apply_order_changes(lake, raw("order_changes"), *clean_inputs[1:])
    order_changes.apply_order_changes(lake, changes, *clean_inputs[1:])
    for _ in range(2):
        order_changes.merge_orders(lake, changes)

    assert lake.partitions(DAILY_SALES) == ["2024-03-01", "2024-03-02", "2024-05-01"]
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    actions = collect_rows(lake.read(SEGMENT_CHANGES).select("customer_id", "action"))
    assert sorted(actions) == [(2, "update"), (5_000_000_000, "delete")]
    merged = (
        lake.read(MIRROR_ORDERS)
        .filter("order_id > 103")
        .select("order_id", "change_id")
    )
    assert sorted(collect_rows(merged)) == [(105, 2), (106, None)]


def test_quarantined_rows_are_recovered_exactly_once(lake, clean_inputs, raw):
    _, customers, products = clean_inputs
    recoverable = (200, 7, 10, "2024-03-01", 1, 10.0, "paid")
    unrecoverable = [
        (201, 8, 10, "2024-03-01", 1, 1.0, "paid"),
        (202, 7, 10, "soon", 1, 1.0, "paid"),
    ]
    orders = raw(
        "orders", *CLEAN_DATASETS["orders"], recoverable, recoverable, *unrecoverable
    )
    populate_lake(lake, orders, customers, products)

    customers = raw(
        "customers", *CLEAN_DATASETS["customers"], (7, "Di Sorn", "West", None)
    )
    assert [
        row.order_id
        for row in recovery.retry_parked(lake, customers, products).collect()
    ] == [
        200,
        200,
    ]
    assert recovery.retry_parked(lake, customers, products).isEmpty()
    assert row_multiset(lake.read(SALES)) == row_multiset(
        silver.build_sales(orders, customers, products)
    )
    assert sorted(row.order_id for row in lake.read(ORDER_QUARANTINE).collect()) == [
        201,
        202,
    ]
    assert_marts_match_silver(lake)


@pytest.mark.parametrize("keep_other_days", [False, True])
def test_recovery_skips_quarantined_rows_already_ingested_by_strict_load(
    lake, clean_inputs, raw, keep_other_days
):
    orders, customers, products = clean_inputs
    silver.load(
        lake, orders, raw("customers", *CLEAN_DATASETS["customers"][:2]), products
    )
    silver.load_strictly(lake, *clean_inputs, keep_other_days)
    assert recovery.retry_parked(lake, customers, products).isEmpty()
    assert row_multiset(lake.read(SALES)) == row_multiset(
        silver.build_sales(*clean_inputs)
    )


def test_erasure_removes_closed_accounts_from_all_files(
    spark, lake, odd_exports, odd_inputs
):
    bronze.load(lake, odd_exports.read_all(*BRONZE))
    populate_lake(lake, *odd_inputs)
    is_retained = "customer_id IS NULL OR customer_id NOT IN (1, 2)"
    expected = {
        table: row_multiset(lake.read(table).filter(is_retained))
        for table in (SALES, ORDER_QUARANTINE)
    }
    closed_accounts = spark.range(1, 3).toDF("customer_id")

    assert erasure.erase(lake, closed_accounts).filter("rows_removed > 0").count() >= 6
    for file in local_path(lake).rglob("*.parquet"):
        ids = pq.ParquetFile(file).read().to_pydict().get("customer_id", [])
        assert not {1, 2} & set(ids), file
    assert {table: row_multiset(lake.read(table)) for table in expected} == expected
    assert erasure.erase(lake, closed_accounts).filter("rows_removed > 0").isEmpty()


def test_erasure_propagates_to_marts_and_persists_after_next_run(
    spark, lake, clean_exports, raw
):
    run = DailyRun(clean_exports, lake, CatalogServingLayer.private(lake))
    run.run()
    bronze.load(
        lake,
        {
            "events": raw(
                "events", *CLEAN_DATASETS["events"], (3, 2, str(NOON), "view", 10)
            )
        },
    )
    unaffected_files = data_files(lake, BRONZE["events"], "2024-03")
    erasure.erase(lake, spark.range(2, 3).toDF("customer_id"))
    assert unaffected_files and data_files(lake, BRONZE["events"]) == unaffected_files
    assert_marts_match_silver(lake)
    reconcile(lake, **clean_exports.read_all(*silver.INPUTS))

    sales_after_erasure = row_multiset(lake.read(SALES))
    run.run()
    assert row_multiset(lake.read(SALES)) == sales_after_erasure
    assert lake.read(BRONZE["customers"]).filter("customer_id = 2").isEmpty()


def test_expiry_preserves_event_counts_after_interruption_and_reload(
    lake, odd_exports, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    bronze.load(lake, odd_exports.read_all("events"))
    counts = row_multiset(expiry.daily_event_counts(lake.read(expiry.EVENTS)))
    cutoff = date(2024, 3, 10)
    retained_files = data_files(lake, expiry.EVENTS, "2024-03-1")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Lake, "make_room", raise_interrupt)
        expiry.expire(lake, cutoff)
    expiry.expire(lake, date(2000, 1, 1))
    assert min(lake.partitions(expiry.EVENTS)) == str(cutoff)
    assert (
        retained_files
        and data_files(lake, expiry.EVENTS, "2024-03-1") == retained_files
    )
    assert row_multiset(expiry.event_history(lake).drop("expired")) == counts

    bronze.load(lake, odd_exports.read_all("events"))
    expiry.expire(lake, cutoff)
    assert row_multiset(expiry.event_history(lake).drop("expired")) == counts


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    lake, odd_inputs
):
    sales = silver.build_sales(*odd_inputs)
    lake.overwrite(SALES, sales)
    for _ in range(2):
        with staged_update(lake) as update:
            update.append(SALES, sales.filter("order_date > '2024-03-01'"))
    rows_before = row_multiset(lake.read(SALES))
    unaffected_files = data_files(lake, SALES, "2024-02")

    report = compaction.compact_sales(lake).select("files_before", "files_after")
    assert set(collect_rows(report)) == {(1, 1), (3, 1)}
    assert row_multiset(lake.read(SALES)) == rows_before
    assert unaffected_files and data_files(lake, SALES, "2024-02") == unaffected_files


def test_compaction_splits_partition_larger_than_target_file_size(spark, lake):
    shop = SampleShop(spark)
    sales = silver.build_sales(shop.orders(), shop.customers(), shop.products())
    single_day_sales = sales.withColumn(
        "order_date", F.lit(date(2024, 5, 1))
    ).repartition(20)
    single_day_sales.write.partitionBy("order_date").parquet(lake.location(SALES).path)
    total_bytes = sum(file.stat().st_size for file in data_files(lake, SALES))

    (stats,) = compaction.compact_sales(
        lake, target_bytes=total_bytes // 4 + 1
    ).collect()
    assert (stats.sale_rows, stats.files_before, stats.files_after) == (
        sales.count(),
        20,
        4,
    )


def test_reconciliation_fails_when_layer_is_missing_rows(lake, clean_inputs):
    populate_lake(lake, *clean_inputs)
    reconcile(lake, *clean_inputs)
    lake.empty_partitions(DAILY_SALES, ["2024-03-02"])
    with pytest.raises(
        QualityError, match="2024-03-02 does not add up: gold_money off by -50100"
    ):
        reconcile(lake, *clean_inputs)
