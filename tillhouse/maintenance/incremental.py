"""Incrementally apply order, customer and product changes to every stored layer in one run.

Sales are rebuilt from the mirrored source tables, because a corrected customer or product can have
sales that never reached silver. Each change log is assumed to be newer than the stored data.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import any_of, union_with_source
from tillhouse.maintenance.order_changes import (
    mirror_orders,
    stage_replace_by_key,
    get_upserts,
)
from tillhouse.maintenance.revisions import MART_KEYS, refresh_marts
from tillhouse.operators.changes import latest_changes
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold, serve, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import EXPORT_SCHEMAS, ORDER_KEY
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    MIRROR_CUSTOMERS,
    MIRROR_ORDERS,
    MIRROR_PRODUCTS,
    ORDER_QUARANTINE,
    SALES,
)
from tillhouse.storage.serving import CatalogServingLayer, ServingLayer
from tillhouse.storage.updates import StagedUpdate, staged_update, writing

CHANGE_LOGS = ("order_changes", "customer_changes", "product_changes")

_MIRROR_TABLES = {
    "orders": MIRROR_ORDERS,
    "customers": MIRROR_CUSTOMERS,
    "products": MIRROR_PRODUCTS,
}
_MERGE_KEYS = {
    "orders": ORDER_KEY,
    "customers": ["customer_id"],
    "products": ["product_id"],
}


def init_mirror(
    lake: Lake, orders: DataFrame, customers: DataFrame, products: DataFrame
) -> None:
    """Mirror the exports that silver was built from, as the baseline for later changes."""
    write_tasks = [
        partial(mirror_orders, lake, lake.without_erased(orders)),
        partial(lake.overwrite, MIRROR_CUSTOMERS, lake.without_erased(customers)),
        partial(lake.overwrite, MIRROR_PRODUCTS, products),
    ]
    with writing(lake):
        run_concurrently(lake.spark, write_tasks)


def catch_up(
    lake: Lake,
    serving: ServingLayer,
    order_changes: DataFrame,
    customer_changes: DataFrame,
    product_changes: DataFrame,
) -> None:
    """Merge the three change logs, recompute affected sales, then audit and publish the marts.

    The result matches a full rebuild. Only days, customers and products whose sales actually
    changed are recomputed, so a rerun is idempotent and rewrites no daily partitions.
    """
    logs = dict(zip(silver.INPUTS, (order_changes, customer_changes, product_changes)))
    with writing(lake):
        with staged_update(lake) as update:
            dedup_tasks = (
                partial(update.keep, latest_changes(logs[name], *_MERGE_KEYS[name]))
                for name in logs
            )
            latest = dict(zip(logs, run_concurrently(lake.spark, dedup_tasks)))
            merge_tasks = (
                partial(_merge_mirror, update, name, latest[name]) for name in logs
            )
            run_concurrently(
                lake.spark, [partial(_restate_sales, update, latest), *merge_tasks]
            )
        gold.audit(
            lake, lake.read(SALES), {mart: lake.read(mart) for mart in gold.MARTS}
        )
        serve.refresh(lake, serving)


def incremental_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and publish all layers, apply the three change logs, and return all served rows."""
    exports = Exports(spark, source_dir)
    lake = gold.create_lake_with_marts(exports, *gold.MARTS)
    init_mirror(lake, **exports.read_all(*silver.INPUTS))
    serving = CatalogServingLayer.private(lake)
    serving.create()
    serve.refresh(lake, serving)

    catch_up(lake, serving, **exports.read_all(*CHANGE_LOGS))
    served_marts = {
        table.name: serving.read(table).withColumnRenamed(mart.money, "revenue")
        for table, mart in gold.MARTS.items()
    }
    dimension_cols = (
        "order_date",
        "region",
        "category",
        "customer_id",
        "product_id",
        "segment",
    )
    return union_with_source(served_marts, "mart").select(
        "mart", *dimension_cols, "orders_count", "revenue"
    )


def _merge_mirror(update: StagedUpdate, name: str, latest: DataFrame) -> None:
    upserts = get_upserts(update.lake, latest)
    if name == "orders":
        stage_replace_by_key(update, MIRROR_ORDERS, latest, upserts)
    else:
        update.merge(
            _MIRROR_TABLES[name], latest.select(_MERGE_KEYS[name]), lambda _: upserts
        )


def _restate_sales(update: StagedUpdate, latest: Mapping[str, DataFrame]) -> None:
    lake = update.lake

    def read_merged(name: str) -> DataFrame:
        unchanged = lookup_join(
            lake.read(_MIRROR_TABLES[name]),
            latest[name],
            *_MERGE_KEYS[name],
            how="anti",
        )
        columns = list(EXPORT_SCHEMAS[name])
        return unchanged.select(columns).union(
            get_upserts(lake, latest[name]).select(columns)
        )

    def filter_affected(df: DataFrame, affected: bool = True) -> DataFrame:
        """Return rows whose order, customer or product changed, or the rest if `affected=False`."""
        flagged = df
        for name, keys in _MERGE_KEYS.items():
            changed_keys = latest[name].select(*keys, F.lit(True).alias(name))
            flagged = lookup_join(flagged, changed_keys, *keys, how="left")
        return flagged.filter(any_of(map(F.isnotnull, _MERGE_KEYS)) == affected).select(
            df.columns
        )

    inputs = (
        update.keep(filter_affected(read_merged("orders"))),
        read_merged("customers"),
        read_merged("products"),
    )
    new_sales = update.keep(silver.build_sales(*inputs))
    combined = union_with_source(
        {"going": filter_affected(lake.read(SALES)), "coming": new_sales}, "side"
    )
    count_diff = F.expr(
        "count_if(side = 'coming') - count_if(side = 'going') AS balance"
    )
    changed_sales = (
        combined.groupBy(*SALES.columns).agg(count_diff).filter("balance != 0")
    )
    affected_keys = update.keep(changed_sales.select(MART_KEYS))

    if days := SALES.partitions_of(affected_keys):
        retained = filter_affected(lake.read(SALES, days), affected=False)
        day_sales = update.replace(
            SALES, new_sales.filter(SALES.within(days)).unionByName(retained), days
        )
        refresh_marts(update, days, day_sales, affected_keys)
    if lake.exists(ORDER_QUARANTINE):
        invalid_orders = update.keep(silver.get_invalid_orders(*inputs))
        weeks = ORDER_QUARANTINE.partitions_of(
            filter_affected(lake.read(ORDER_QUARANTINE)).union(invalid_orders)
        )
        retained = filter_affected(lake.read(ORDER_QUARANTINE, weeks), affected=False)
        update.replace(ORDER_QUARANTINE, retained.unionByName(invalid_orders), weeks)
