"""Propagate silver corrections to the marts that exist in the lake."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.operators.changes import differences
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans import gold, silver
from tillhouse.quality.checks import evaluate_rules
from tillhouse.quality.rules import RowRule
from tillhouse.session import run_concurrently
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    SALES,
    SEGMENT_CHANGES,
)
from tillhouse.storage.table import Table
from tillhouse.storage.updates import StagedUpdate

MART_KEYS = [mart.key for mart in gold.MARTS.values()]


def refresh_marts(
    update: StagedUpdate,
    days: Collection[str],
    day_sales: DataFrame,
    touched: DataFrame,
    marts: Collection[Table] = tuple(gold.MARTS),
) -> None:
    """Stage updates so existing marts match a full rebuild, and validate all new rows.

    `day_sales` holds all post-update sales for the changed `days`. `touched` holds the date,
    customer and product of every added or removed sale; only those keys are recomputed.
    """

    def refresh(mart: Table) -> DataFrame:
        with gold.guard_money_overflow(mart):
            return _refresh_mart(update, mart, days, day_sales, touched)

    marts = [mart for mart in marts if update.lake.exists(mart)]
    new_rows = run_concurrently(
        update.lake.spark, (partial(refresh, mart) for mart in marts)
    )
    datasets = {silver.DATASET: day_sales} | {
        mart.name: df for mart, df in zip(marts, new_rows)
    }
    rules = [rule for rule in silver.RULES + gold.RULES if isinstance(rule, RowRule)]
    evaluate_rules(
        datasets, [rule for rule in rules if rule.dataset in datasets]
    ).enforce()


def _refresh_mart(
    update: StagedUpdate,
    table: Table,
    days: Collection[str],
    day_sales: DataFrame,
    touched: DataFrame,
) -> DataFrame:
    mart, lake = gold.MARTS[table], update.lake
    if table is DAILY_SALES:
        return update.replace(table, mart.build(day_sales), days)

    # Lifetime distinct counts are not additive, so recompute affected keys over the full history.
    affected_keys = update.keep(touched.select(mart.key).distinct())
    sales = lake.read(SALES).filter(~SALES.within(days)).unionByName(day_sales)
    after = update.keep(mart.build(lookup_join(sales, affected_keys, mart.key)))
    if table is CUSTOMER_SEGMENTS:
        before = lake.read(table).join(affected_keys, mart.key, "left_semi")
        changes = differences(
            before, after, mart.key, ["orders_count", "total_spent", "segment"]
        )
        update.replace(SEGMENT_CHANGES, changes.select(*SEGMENT_CHANGES.columns))
    update.merge(table, affected_keys, lambda _: after)
    return after
