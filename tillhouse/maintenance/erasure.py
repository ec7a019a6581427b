"""Erase closed accounts from the lake."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.maintenance.order_changes import mirror_orders
from tillhouse.maintenance.revisions import refresh_marts
from tillhouse.operators.changes import is_delete, latest_changes
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    ERASED_ACCOUNTS,
    MIRROR_CUSTOMERS,
    MIRROR_EVENTS,
    PRODUCT_PERFORMANCE,
    SALES,
    TABLES,
)
from tillhouse.storage.table import Table
from tillhouse.storage.updates import (
    StagedUpdate,
    list_orphaned_staging_dirs,
    staged_update,
)

log = logging.getLogger(__name__)


def get_closed_accounts(customer_changes: DataFrame) -> DataFrame:
    """Return the customer IDs whose latest change is a delete."""
    return (
        latest_changes(customer_changes, "customer_id")
        .filter(is_delete())
        .select("customer_id")
    )


def erase(lake: Lake, accounts: DataFrame) -> DataFrame:
    """Delete the accounts from every stored table with a `customer_id`; return a per-table report.

    Only affected partitions are rewritten, once each, which also deletes their old files. The
    accounts' sales are removed from the marts. Only the IDs are kept, to filter later loads.
    """
    with staged_update(lake) as update:
        tables = [
            t for t in TABLES.values() if "customer_id" in t.columns and lake.exists(t)
        ]
        if not tables:
            raise FileNotFoundError(f"{lake.root.path} holds no table with customers")
        closed = update.keep(accounts.select("customer_id").dropna().distinct())
        newly_closed = lake.without_erased(closed).toDF(*ERASED_ACCOUNTS.columns)
        tasks = [partial(_stage_erasure, update, table, closed) for table in tables]
        *table_stats, _ = run_concurrently(
            lake.spark, [*tasks, partial(update.append, ERASED_ACCOUNTS, newly_closed)]
        )
    for staging_dir in list_orphaned_staging_dirs(lake):
        log.warning(
            "%s was left by a stopped job and may hold erased rows", staging_dir.path
        )
    return union_all(
        lake.read(table).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("dataset"),
            F.lit(before.rows).cast("bigint").alias("rows_before"),
            (before.rows - F.count("*")).alias("rows_removed"),
            F.count("*").alias("rows_after"),
            F.lit(before.accounts).cast("bigint").alias("customers_removed"),
        )
        for table, before in zip(tables, table_stats)
    )


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write five tables with customer data, erase closed accounts, and return the report."""
    exports = Exports(spark, source_dir)
    lake = Lake.scratch(spark)
    sales = silver.build_sales_from_exports(exports)
    write_tasks = [
        partial(lake.overwrite, MIRROR_CUSTOMERS, exports.read("customers")),
        partial(mirror_orders, lake, exports.read("orders")),
        partial(lake.overwrite, MIRROR_EVENTS, exports.read("events")),
        partial(lake.overwrite, SALES, sales),
        partial(lake.overwrite, CUSTOMER_SEGMENTS, gold.customer_segments(sales)),
    ]
    run_concurrently(spark, write_tasks)
    return erase(lake, get_closed_accounts(exports.read("customer_changes"))).drop(
        "layer"
    )


def _stage_erasure(update: StagedUpdate, table: Table, closed: DataFrame) -> Row:
    """Stage the deletion of closed accounts from a table and return its pre-erasure stats."""
    lake = update.lake
    closed_ids = closed.withColumn("closed_id", F.col("customer_id"))
    flagged = lookup_join(lake.read(table), closed_ids, "customer_id", how="left")
    rewrite_by_partition = table.partitioning and not table.revised_by
    partition = table.partition_name() if rewrite_by_partition else F.lit("")
    affected_partition = F.when(F.isnotnull("closed_id"), partition).alias("partition")
    row_counts = flagged.groupBy("closed_id", affected_partition).count()
    stats = row_counts.agg(
        F.zeroifnull(F.sum("count")).alias("rows"),
        F.count_distinct("closed_id").alias("accounts"),
        F.collect_set("partition").alias("partitions"),
    ).first()
    if table.revised_by:
        # A superseded revision may contain an account that is absent from the current rows.
        if (
            not lake.read_files(table)
            .join(closed, "customer_id", "left_semi")
            .isEmpty()
        ):
            update.replace(
                table, lookup_join(lake.read(table), closed, "customer_id", how="anti")
            )
    elif stats.accounts:
        partitions = stats.partitions if rewrite_by_partition else None
        stored = lake.read(table, partitions)
        retained = update.replace(
            table, lookup_join(stored, closed, "customer_id", how="anti"), partitions
        )
        if table is SALES:
            deleted = lookup_join(stored, closed, "customer_id", how="semi")
            refresh_marts(
                update,
                partitions,
                retained,
                deleted,
                (DAILY_SALES, PRODUCT_PERFORMANCE),
            )
    return stats
