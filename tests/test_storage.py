from __future__ import annotations

import os
import time
from collections import Counter
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import row_multiset
from tests.shops import data_files, local_path
from tillhouse.functions.columns import create_literal_df
from tillhouse.maintenance.compaction import compact
from tillhouse.sources.sample import SampleShop
from tillhouse.storage import lock, scratch, updates
from tillhouse.storage.files import Location
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import DAILY_SALES, MIRROR_CUSTOMERS, MIRROR_PRODUCTS
from tillhouse.storage.serving import (
    SORT_KEYS,
    CatalogServingLayer,
    JdbcServingLayer,
    ServingTableConflictError,
)
from tillhouse.storage.updates import staged_update, writing

JANUARY = "2024-01-31"
FEBRUARY = "2024-02-01"
MARCH = "2024-03-05"


@pytest.fixture
def mart(spark):
    """Return a factory for daily sales DataFrames with the same GMV for each day and region."""

    def create_df(gmv: int, *days: str, regions: str = "N"):
        rows = [
            (
                date.fromisoformat(day),
                region,
                "Home",
                1,
                1,
                1,
                Decimal(gmv),
                Decimal(gmv),
            )
            for region in regions
            for day in days
        ]
        return create_literal_df(spark, rows, DAILY_SALES.columns)

    return create_df


def collect_daily_gmv(df) -> list[tuple[str, int]]:
    return sorted((str(row.order_date), int(row.gmv)) for row in df.collect())


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_removes_stale_partitions(lake, mart, configure, session_mode):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    lake.overwrite(DAILY_SALES, mart(1, JANUARY, FEBRUARY))
    result = lake.overwrite(DAILY_SALES, mart(2, FEBRUARY, MARCH))
    assert (result.rows, result.partitions) == (2, [FEBRUARY, MARCH])
    assert lake.partitions(DAILY_SALES) == [FEBRUARY, MARCH]
    assert collect_daily_gmv(lake.store(DAILY_SALES, mart(3))) == []


def test_specified_partitions_are_overwritten_even_without_new_rows(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY, FEBRUARY, MARCH))
    january_files = data_files(lake, DAILY_SALES, JANUARY)
    lake.overwrite(DAILY_SALES, mart(2, MARCH), [FEBRUARY, MARCH])
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 1), (MARCH, 2)]
    assert data_files(lake, DAILY_SALES, JANUARY) == january_files


def test_failed_write_preserves_existing_partitions(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY))
    failing_df = (
        mart(2, JANUARY).repartition(2).withColumn("gmv", F.raise_error("task lost"))
    )
    with pytest.raises(Exception, match="task lost"):
        lake.overwrite(DAILY_SALES, failing_df)
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 1)]


@pytest.mark.parametrize(
    "table", [MIRROR_PRODUCTS, MIRROR_CUSTOMERS], ids=lambda table: table.name
)
def test_task_retries_do_not_duplicate_rows(spark, lake, table):
    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("made to fail by the test")

    df = getattr(SampleShop(spark, 30_000, 30_000), table.name)()
    result = lake.overwrite(
        table, df.coalesce(2).mapInArrow(fail_first_attempt, df.schema)
    )
    assert result.rows == 30_000
    assert row_multiset(lake.read(table)) == row_multiset(df)


def test_staged_update_can_read_its_target_table(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY, MARCH))
    with staged_update(lake) as update:
        update.replace(
            DAILY_SALES, lake.read(DAILY_SALES).withColumn("gmv", F.col("gmv") + 1)
        )
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 2), (MARCH, 2)]
    assert updates.list_orphaned_staging_dirs(lake) == []


def test_publish_moves_staged_files_without_rewriting(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY, FEBRUARY, MARCH))
    january_files = data_files(lake, DAILY_SALES, JANUARY)
    with staged_update(lake) as update:
        (staged_file,) = update.replace(
            DAILY_SALES, mart(2, MARCH), [FEBRUARY, MARCH]
        ).inputFiles()
    (published_file,) = data_files(lake, DAILY_SALES) - january_files
    assert staged_file.endswith(published_file.name)
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 1), (MARCH, 2)]
    assert lake.partitions(DAILY_SALES) == [JANUARY, MARCH]


def test_merge_appends_revisions_and_compaction_consolidates_them(lake, raw):
    customers = {key: (key, "listed", "North", None) for key in range(500)}
    lake.overwrite(MIRROR_CUSTOMERS, raw("customers", *customers.values()))
    base_files = data_files(lake, MIRROR_CUSTOMERS)
    for name, keys, deleted_keys in [
        ("first", range(480, 530), {481, 520}),
        ("again", [481, 482], {482}),
    ]:
        changes = {key: (key, name, "South", None) for key in keys}
        changes_df = raw("customers", *changes.values())
        upserts_df = changes_df.filter(~F.col("customer_id").isin(*deleted_keys))
        with staged_update(lake) as update:
            update.merge(
                MIRROR_CUSTOMERS, changes_df.select("customer_id"), lambda _: upserts_df
            )
        customers = {
            key: row
            for key, row in (customers | changes).items()
            if key not in deleted_keys
        }
        assert row_multiset(lake.read(MIRROR_CUSTOMERS)) == Counter(customers.values())
    assert base_files < data_files(lake, MIRROR_CUSTOMERS)

    compact(lake, MIRROR_CUSTOMERS)
    assert lake.partitions(MIRROR_CUSTOMERS) == ["0"]
    assert row_multiset(lake.read(MIRROR_CUSTOMERS)) == Counter(customers.values())


def test_writer_with_expired_lease_does_not_publish(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY))
    with pytest.raises(lock.LakeBusyError, match="lapsed"), staged_update(
        lake
    ) as update:
        update.replace(DAILY_SALES, mart(2, MARCH))
        (heartbeat,) = local_path(lake, "_locks").glob("*/heartbeat")
        os.utime(heartbeat, (time.time() - lock.LEASE_SECONDS - 5,) * 2)
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 1)]


def test_aborted_update_leaves_table_unchanged(lake, mart):
    lake.overwrite(DAILY_SALES, mart(1, JANUARY))
    with pytest.raises(KeyboardInterrupt), staged_update(lake) as update:
        update.replace(DAILY_SALES, mart(2, MARCH))
        raise KeyboardInterrupt
    assert collect_daily_gmv(lake.read(DAILY_SALES)) == [(JANUARY, 1)]
    assert updates.list_orphaned_staging_dirs(lake) == []


@pytest.mark.parametrize("stop_at", [MARCH, MIRROR_PRODUCTS.folder])
def test_next_job_completes_partially_published_update(
    spark, lake, mart, raw, monkeypatch, stop_at
):
    lake.overwrite(MIRROR_PRODUCTS, raw("products", (1, "old", "Home", 1.0)))
    new_products_df = raw("products", (2, "new", "Home", 1.0))
    lake.overwrite(DAILY_SALES, mart(1))
    original_move_to = Location.move_to

    def failing_move_to(self, target):
        if stop_at in target.path:
            raise KeyboardInterrupt
        original_move_to(self, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", failing_move_to)
        with staged_update(lake) as update:
            update.replace(MIRROR_PRODUCTS, new_products_df)
            update.append(DAILY_SALES, mart(1, JANUARY, MARCH))

    reopened_lake = Lake(spark, lake.root.path)
    with writing(reopened_lake):
        assert row_multiset(reopened_lake.read(MIRROR_PRODUCTS)) == row_multiset(
            new_products_df
        )
        assert collect_daily_gmv(reopened_lake.read(DAILY_SALES)) == [
            (JANUARY, 1),
            (MARCH, 1),
        ]
        reopened_lake.overwrite(MIRROR_PRODUCTS, raw("products"))
    with writing(reopened_lake):
        assert reopened_lake.read(MIRROR_PRODUCTS).isEmpty()


def test_write_lock_is_exclusive_and_reentrant(spark, lake):
    other_writer = Lake(spark, lake.root.path)
    with lake.locked(), lake.locked():
        with pytest.raises(lock.LakeBusyError), other_writer.locked():
            pass
    with other_writer.locked():
        pass


def test_killed_job_lease_expires_without_being_deleted(lake):
    heartbeat = local_path(lake, "_locks/claim-killed/heartbeat")
    heartbeat.parent.mkdir(parents=True)
    heartbeat.touch()
    with pytest.raises(lock.LakeBusyError), lake.locked():
        pass
    expired_mtime = time.time() - lock.LEASE_SECONDS - 5
    os.utime(heartbeat, (expired_mtime, expired_mtime))
    with lake.locked():
        assert heartbeat.exists()


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "rows"
        )


@pytest.fixture
def external(spark, lake, tmp_path):
    """Return a JDBC serving layer backed by Spark's bundled Derby (embedded, in-memory, no port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcServingLayer(lake, f"jdbc:derby:memory:{tmp_path.name};create=true")


@pytest.fixture(params=["catalog", "jdbc"])
def serving(request, lake, external):
    return CatalogServingLayer.private(lake) if request.param == "catalog" else external


def test_partitioned_jdbc_read_returns_all_rows(lake, external, mart):
    lake.overwrite(DAILY_SALES, mart(1, FEBRUARY, MARCH))
    df = mart(1, JANUARY, FEBRUARY, MARCH, "2024-12-24")
    external.create()
    external.load(DAILY_SALES, df)
    actual_df = external.read(DAILY_SALES)
    assert actual_df.select(F.spark_partition_id()).distinct().count() > 1
    assert row_multiset(actual_df) == row_multiset(df)


def test_layout_template_renders_keys_per_jdbc_table(lake):
    layout = "PARTITION BY $month_key ORDER BY ($sort_key)"
    serving = JdbcServingLayer(
        lake, "unused", table_options={"customer_segments": "OWN"}, layout=layout
    )
    daily_clause, customers_clause, products_clause = map(
        serving.table_clause, SORT_KEYS
    )
    assert daily_clause.endswith(
        "MONTH FROM order_date) ORDER BY (order_date, region, category)"
    )
    assert customers_clause == "OWN"
    assert products_clause == "PARTITION BY 0 ORDER BY (category, revenue, product_id)"


def test_serving_load_overwrites_entire_table(serving, mart, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    serving.create()
    assert serving.read(DAILY_SALES).dtypes == list(DAILY_SALES.columns.items())
    assert serving.read(DAILY_SALES).isEmpty()
    serving.load(DAILY_SALES, mart(1, JANUARY, FEBRUARY))
    serving.load(DAILY_SALES, mart(2, FEBRUARY, MARCH))
    serving.create()
    assert collect_daily_gmv(serving.read(DAILY_SALES)) == [(FEBRUARY, 2), (MARCH, 2)]


def test_serving_files_are_partitioned_by_month_sorted_and_discovered_by_new_catalog(
    lake, mart
):
    first_layer = CatalogServingLayer.private(lake)
    second_layer = CatalogServingLayer.private(lake)
    df = mart(1, "2024-03-09", MARCH, JANUARY, regions="WNS")
    first_layer.create()
    first_layer.load(DAILY_SALES, df)
    (march_file,) = local_path(lake, "serving/daily_sales").rglob(
        "month_key=202403/*.parquet"
    )
    keys = [
        (row["order_date"], row["region"])
        for row in pq.ParquetFile(march_file).read().to_pylist()
    ]
    assert len(keys) == 6 and keys == sorted(keys)
    second_layer.create()
    assert row_multiset(second_layer.read(DAILY_SALES)) == row_multiset(df)


def test_failed_serving_load_preserves_existing_rows(lake, mart):
    serving = CatalogServingLayer.private(lake)
    serving.create()
    serving.load(DAILY_SALES, mart(1, JANUARY))
    failing_df = (
        mart(2, MARCH).repartition(2).withColumn("gmv", F.raise_error("task lost"))
    )
    with pytest.raises(Exception, match="task lost"):
        serving.load(DAILY_SALES, failing_df)
    assert collect_daily_gmv(serving.read(DAILY_SALES)) == [(JANUARY, 1)]


def test_serving_table_ownership_transfers_only_from_scratch_lake(
    spark, lake, mart, tmp_path
):
    scratch_layer = CatalogServingLayer.private(Lake.scratch(spark))
    owner_layer = CatalogServingLayer(lake, scratch_layer.database)
    for gmv, serving in enumerate([scratch_layer, owner_layer]):
        serving.create()
        serving.load(DAILY_SALES, mart(gmv, JANUARY))
    for other_layer in (
        scratch_layer,
        CatalogServingLayer(
            Lake(spark, str(tmp_path / "other")), scratch_layer.database
        ),
    ):
        with pytest.raises(ServingTableConflictError):
            other_layer.create()
        with pytest.raises(ServingTableConflictError):
            other_layer.load(DAILY_SALES, mart(9, MARCH))
    assert collect_daily_gmv(owner_layer.read(DAILY_SALES)) == [(JANUARY, 1)]
