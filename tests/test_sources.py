from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import row_multiset, collect_rows
from tillhouse.quality.checks import QualityError
from tillhouse.sources import sample
from tillhouse.sources.deliveries import load_deliveries
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import EXPORT_SCHEMAS, ORDERS
from tillhouse.storage.layout import BRONZE, DELIVERED_ORDERS, SCHEMA_DIFFERENCES


def test_missing_export_error_includes_dataset_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no orders export"):
        Exports(spark, str(tmp_path)).read("orders")


def test_sample_data_has_expected_schemas_and_distributions(spark, tmp_path):
    sample.SampleShop(spark).write(str(tmp_path))
    for name in BRONZE:
        assert spark.read.parquet(str(tmp_path / name)).dtypes == list(
            EXPORT_SCHEMAS[name].items()
        )
    datasets = Exports(spark, str(tmp_path)).read_all(*BRONZE)
    customers, products, orders, events = (df.collect() for df in datasets.values())
    prices = {row.product_id: Decimal(str(row.base_price)) for row in products}

    assert sorted(row.customer_id for row in customers) == list(range(1, 501))
    assert {row.region for row in customers} == set(sample.REGIONS)
    assert sorted(prices) == list(range(1001, 1101))
    assert 300 <= min(prices.values()) and max(prices.values()) <= 25000
    days = sorted({row.order_date for row in orders})
    assert (days[0], days[-1], len(days)) == ("2024-05-01", "2024-06-30", 61)
    assert {row.quantity for row in orders} == {1, 2, 3, 4, 5}
    assert all(
        row.total_amount == float(prices[row.product_id] * row.quantity)
        for row in orders
    )
    status_counts = Counter(row.status for row in orders)
    assert status_counts == pytest.approx(
        {"paid": 8800, "cancelled": 800, "refunded": 400}, abs=100
    )
    assert len(events) == 2 * len(orders) + status_counts["paid"]
    assert {row.event_time[11:] for row in events} == {
        "23:52:00",
        "23:56:00",
        "00:00:00",
    }


def test_sample_data_depends_on_seed_but_not_parallelism(spark, configure):
    shop = sample.SampleShop(spark, order_count=200)
    orders = row_multiset(shop.orders())
    configure({"spark.sql.leafNodeDefaultParallelism": "3"})
    assert row_multiset(shop.orders()) == orders
    assert (
        row_multiset(sample.SampleShop(spark, order_count=200, seed=1).orders())
        != orders
    )


def test_deliveries_with_schema_drift_preserve_values(lake, odd_exports):
    orders_df = odd_exports.read("orders")
    old_df = orders_df.select(sorted(ORDERS)).withColumn(
        "quantity", orders_df.quantity.cast("string")
    )
    new_df = orders_df.withColumns({"channel": F.lit("web"), "note": F.lit(1)})
    load_deliveries(lake, {"old": old_df, "new": new_df, "empty": orders_df.limit(0)})

    stored_df = lake.read(DELIVERED_ORDERS)
    for delivery in ("old", "new"):
        assert row_multiset(
            stored_df.filter(stored_df.delivery == delivery).select(*ORDERS)
        ) == row_multiset(orders_df)
    assert set(collect_rows(stored_df.select("delivery", "channel"))) == {
        ("old", None),
        ("new", "web"),
    }
    assert set(collect_rows(lake.read(SCHEMA_DIFFERENCES))) >= {
        ("old", "quantity", "type", "bigint", "string"),
        ("old", "order_id", "position", "1", "3"),
        ("new", "note", "extra", None, "int"),
    }


def test_invalid_delivery_is_rejected_and_table_is_unchanged(lake, clean_exports):
    orders_df = clean_exports.read("orders")
    load_deliveries(lake, {"good": orders_df})
    with pytest.raises(QualityError, match="delivery bad lacks column status"):
        load_deliveries(lake, {"good": orders_df, "bad": orders_df.drop("status")})
    for quantity in ("many", 2.5):
        with pytest.raises(
            Exception, match="delivery bad has a quantity that is no bigint"
        ):
            load_deliveries(
                lake, {"bad": orders_df.withColumn("quantity", F.lit(quantity))}
            )
    assert row_multiset(lake.read(DELIVERED_ORDERS).select(*ORDERS)) == row_multiset(
        orders_df
    )
