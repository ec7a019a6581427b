"""Gold to serving: copy the validated marts into the tables that users query."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.functions.dates import month_key
from tillhouse.functions.money import money_sum
from tillhouse.plans import gold, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import DAILY_SALES
from tillhouse.storage.scratch import materialize
from tillhouse.storage.serving import (
    DEFAULT_DATABASE,
    CatalogServingLayer,
    ServingLayer,
)
from tillhouse.storage.table import Table
from tillhouse.storage.updates import writing


def refresh(
    lake: Lake, serving: ServingLayer, marts: Collection[Table] = tuple(gold.MARTS)
) -> None:
    """Overwrite the serving tables with their gold marts. The refresh is idempotent."""
    with writing(lake):
        run_concurrently(
            lake.spark, (partial(serving.load, mart, lake.read(mart)) for mart in marts)
        )


def served_totals(serving: ServingLayer) -> DataFrame:
    """Return row, order and monetary totals per serving table, by month for the daily mart."""
    combined_df = union_all(
        serving.read(table).select(
            F.lit(table.name).alias("table_name"),
            (month_key("order_date") if table is DAILY_SALES else F.lit(0)).alias(
                "month_key"
            ),
            "orders_count",
            F.col(mart.money).alias("money"),
        )
        for table, mart in gold.MARTS.items()
    )
    return combined_df.groupBy("table_name", "month_key").agg(
        F.count("*").alias("row_count"),
        F.sum("orders_count").alias("orders_total"),
        money_sum("money").alias("money_total"),
    )


def serving_refresh(
    spark: SparkSession,
    source_dir: str,
    database: str = DEFAULT_DATABASE,
    loads: int = 2,
) -> DataFrame:
    """Build the marts, load the serving tables and return their totals.

    Table creation and loading are repeated, so the totals also demonstrate idempotency. Mart files
    must last as long as their catalog entries, so they go in the warehouse if there is a metastore.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        lake = Lake.scratch(spark)
    else:
        lake = Lake(
            spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}_lake"
        )
    gold.publish(
        lake, materialize(silver.build_sales_from_exports(Exports(spark, source_dir)))
    )
    serving = CatalogServingLayer(lake, database)
    for _ in range(loads):
        serving.create()
        refresh(lake, serving)
    # Materialize now, since the next refresh of this database replaces the underlying files.
    return materialize(served_totals(serving))
