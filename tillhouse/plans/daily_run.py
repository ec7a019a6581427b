"""Run the daily pipeline in one Spark session: init, bronze, silver and gold, in that order."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.functions.money import MONEY, money_sum
from tillhouse.plans import bronze, gold, serve, silver
from tillhouse.plans.journal import Journal
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake, WriteMetrics
from tillhouse.storage.layout import BRONZE, DAILY_SALES, SALES
from tillhouse.storage.serving import CatalogServingLayer, ServingLayer
from tillhouse.storage.updates import writing

log = logging.getLogger(__name__)

STAGES = ("init", "bronze", "silver", "gold")


@dataclass(frozen=True)
class DailyRun:
    """The daily pipeline. Each stage reads persisted upstream output, so it can also run alone.

    A `strict` run fails on any invalid row, whereas the default run quarantines such rows.
    Use `keep_other_days` for incremental exports that cover only some order dates.
    """

    exports: Exports
    lake: Lake
    serving: ServingLayer
    strict: bool = False
    keep_other_days: bool = False
    retries: int = 1
    retry_seconds: float = 0

    def init(self) -> None:
        """Create any missing serving tables."""
        self.serving.create()

    def bronze(self) -> None:
        """Validate the four exports and write them to bronze."""
        load = bronze.load_strictly if self.strict else bronze.load
        load(self.lake, self.exports.read_all(*BRONZE))

    def silver(self) -> None:
        """Build the sales table from bronze."""
        load = silver.load_strictly if self.strict else silver.load
        inputs = bronze.read_datasets(self.lake, *silver.INPUTS)
        load(self.lake, **inputs, keep_other_days=self.keep_other_days)

    def gold(self) -> None:
        """Build the marts from all of silver and refresh the serving tables."""
        gold.publish(self.lake, self.lake.read(SALES))
        serve.refresh(self.lake, self.serving)

    def run(
        self, run_id: str | None = None, stages: Collection[str] = STAGES
    ) -> Journal:
        """Run the stages under the lake's lock. Pass the id of an interrupted run to resume it."""
        run_id = run_id or uuid4().hex
        journal = Journal(self.lake, run_id)
        with writing(self.lake):
            for stage in sorted(stages, key=STAGES.index):
                if journal.finished(stage):
                    log.info("run %s: %s is already finished", run_id, stage)
                else:
                    log.info("run %s: starting %s", run_id, stage)
                    self._run_stage(stage, journal)
        log.info("run %s: finished", run_id)
        return journal

    def _run_stage(self, stage: str, journal: Journal) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with journal.attempt(stage):
                    return getattr(self, stage)()
            except Exception as error:
                if not retries_left:
                    raise
                log.warning("%s failed and will be tried again: %s", stage, error)
                time.sleep(self.retry_seconds)


def load_redelivery(lake: Lake, orders: DataFrame) -> WriteMetrics:
    """Load a new batch of orders, overwrite its date partitions in silver and rebuild gold."""
    with writing(lake):
        bronze.load(lake, {"orders": orders})
        metrics = silver.load(
            lake, **bronze.read_datasets(lake, *silver.INPUTS), keep_other_days=True
        )
        gold.publish(lake, lake.read(SALES))
        return metrics


def inventory(lake: Lake, serving: ServingLayer) -> DataFrame:
    """Return the row count and monetary total of each output dataset, read from its files."""
    datasets = [
        ("bronze", table.name, lake.read(table), "NULL") for table in BRONZE.values()
    ]
    datasets.append(("silver", SALES.name, lake.read(SALES), "total_amount"))
    for table, mart in gold.MARTS.items():
        datasets.append(("gold", table.name, lake.read(table), mart.money))
        datasets.append(("serving", table.name, serving.read(table), mart.money))
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS dataset",
            "count(*) AS row_count",
            f"CAST(sum({amount_expr}) AS {MONEY}) AS money_total",
        )
        for layer, name, df, amount_expr in datasets
    )


def full_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run the full daily pipeline and return a summary of the datasets it wrote.

    The output directory and serving database default to temporary ones.
    """
    lake = Lake(spark, output_dir) if output_dir else Lake.scratch(spark)
    serving = (
        CatalogServingLayer(lake, database)
        if database
        else CatalogServingLayer.private(lake)
    )
    DailyRun(Exports(spark, source_dir), lake, serving).run()
    return inventory(lake, serving)


def daily_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the orders, apply the redelivered batch and summarise each date partition."""
    exports = Exports(spark, source_dir)
    lake = Lake.scratch(spark)
    bronze.load(lake, exports.read_all(*silver.INPUTS))
    silver.load(lake, **bronze.read_datasets(lake, *silver.INPUTS))
    metrics = load_redelivery(lake, exports.read("order_redelivery"))

    daily_counts = lake.read(SALES).groupBy("order_date")
    daily_counts = daily_counts.agg(
        F.count("*").alias("sale_rows"),
        F.count_distinct("order_id").alias("orders_count"),
    )
    daily_gmv = (
        lake.read(DAILY_SALES).groupBy("order_date").agg(money_sum("gmv").alias("gmv"))
    )
    is_redelivered = SALES.within(metrics.partitions).alias("redelivered")
    summary = daily_counts.join(daily_gmv, "order_date", "left")
    return summary.select(
        "order_date", is_redelivered, "sale_rows", "orders_count", "gmv"
    )
