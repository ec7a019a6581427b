"""Test the physical plan properties that jobs need in order to scale to a large cluster."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.shops import data_files
from tillhouse.analytics import browsing
from tillhouse.analytics.products import top_products
from tillhouse.operators.lookup import filter_to_key_range, lookup_join
from tillhouse.plans import bronze, gold, reports, silver
from tillhouse.session import TUNING_DEFAULTS, apply_tuning_defaults
from tillhouse.sources.sample import SampleShop
from tillhouse.storage.layout import SALES


def executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


@pytest.fixture
def small_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_scans_use_predicate_pushdown_and_column_pruning(clean_exports):
    plan = executed_plan(
        gold.daily_sales(silver.build_sales_from_exports(clean_exports))
    )
    assert "EqualTo(status,paid)" in plan
    assert "registration_date" not in plan
    assert plan.count("FileScan") == 3


def test_event_times_are_parsed_once(clean_exports):
    events = bronze.valid_events(clean_exports.read("events"))
    assert executed_plan(events.filter("event_time > '2024-01-01'")).count("RLIKE") == 1


@pytest.mark.parametrize(
    ("dataset", "job"),
    [
        (
            "events",
            lambda df, _, __: browsing.visits(bronze.valid_events(df)).toArrow(),
        ),
        (
            "events",
            lambda df, _, dimensions: browsing.find_abandoned_carts(
                bronze.get_accepted_rows("events", df), dimensions["products"]
            ).toArrow(),
        ),
        ("events", lambda df, lake, _: bronze.load(lake, {"events": df})),
        ("orders", lambda df, lake, dimensions: silver.load(lake, df, **dimensions)),
    ],
    ids=["visits", "abandoned carts", "bronze", "silver"],
)
def test_fact_table_is_scanned_once(spark, lake, odd_exports, configure, dataset, job):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    df = odd_exports.read(dataset)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    dimensions = odd_exports.read_all("customers", "products")
    job(df.repartition(8).mapInArrow(count_rows, df.schema), lake, dimensions)
    assert df.count() <= rows_read.value < 1.5 * df.count()


def test_dimensions_are_broadcast_only_below_threshold(clean_exports, configure):
    assert (
        executed_plan(silver.build_sales_from_exports(clean_exports)).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in executed_plan(
        silver.build_sales_from_exports(clean_exports)
    )


def test_date_range_filter_prunes_partitions(lake, clean_exports):
    lake.overwrite(SALES, silver.build_sales_from_exports(clean_exports))
    for file in data_files(lake, SALES, "2024-03"):
        file.write_bytes(b"made unreadable by the test")
    (row,) = reports.product_performance_between(
        lake, date(2024, 4, 1), date(2024, 4, 30)
    ).collect()
    assert (row.product_id, row.orders_count) == (10, 2)


def test_key_range_filter_is_pushed_down(spark, clean_exports):
    order_ids = spark.range(102, 104).toDF("order_id")
    plan = executed_plan(
        filter_to_key_range(clean_exports.read("orders"), order_ids, "order_id")
    )
    assert "GreaterThanOrEqual(order_id,102), LessThanOrEqual(order_id,103)" in plan


def test_skew_join_applies_with_downstream_aggregation_on_join_key(
    spark, scattered, small_tasks
):
    facts = spark.range(300_000, numPartitions=8)
    facts = facts.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")
    dimension = spark.range(300_000).selectExpr("id AS key", "id % 7 AS label")
    joined = (
        lookup_join(facts, dimension, "key")
        .groupBy("key")
        .agg(F.max("value").alias("value"))
    )
    assert "skew=true" in executed_plan(joined.agg(F.min("value")))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_applies_with_preaggregated_dimension(
    spark, scattered, small_tasks, how
):
    facts = spark.range(300_000, numPartitions=8)
    facts = facts.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value")
    dimension = spark.range(1000).selectExpr("id % 100 AS key").groupBy("key").count()
    joined = lookup_join(facts, dimension, "key", how=how)
    assert "skew=true" in executed_plan(joined.agg(*map(F.min, joined.columns)))


def test_tuning_defaults_do_not_override_explicit_config(spark, configure):
    explicit_key, unset_key, *_ = TUNING_DEFAULTS
    configure({explicit_key: "false"})
    spark.conf.unset(unset_key)
    apply_tuning_defaults(spark)
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
        "false",
        TUNING_DEFAULTS[unset_key],
    )


def test_warns_when_config_prevents_skew_detection(spark, configure):
    configure({"spark.sql.shuffle.partitions": "20000"})
    with pytest.warns(UserWarning, match="accurateBlockSkewedFactor"):
        apply_tuning_defaults(spark)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, lake, small_tasks):
    shop = SampleShop(spark, order_count=30_000)
    skewed_date = F.when(F.col("order_id") % 3 == 0, "2024-07-01").otherwise(
        F.col("order_date")
    )
    orders = shop.orders().withColumn("order_date", skewed_date).repartition(8)
    lake.overwrite(SALES, silver.build_sales(orders, shop.customers(), shop.products()))
    assert len(data_files(lake, SALES, "2024-07-01")) > 2
    assert len(data_files(lake, SALES, "2024-05-01")) == 1


def test_top_products_applies_window_group_limit_before_shuffle(spark, odd_shop):
    plan = executed_plan(top_products(spark, odd_shop))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
