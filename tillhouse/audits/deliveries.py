"""Pre-load audits of a delivery: rows rejected at ingestion and changes to daily sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_all
from tillhouse.functions.dates import date_range
from tillhouse.functions.money import money_sum_or_zero
from tillhouse.plans import bronze, silver
from tillhouse.sources.exports import Exports
from tillhouse.sources.schemas import ORDERS
from tillhouse.storage.layout import BRONZE


def count_rejection_reasons(quarantined: DataFrame) -> DataFrame:
    """Count quarantined rows per dataset and reason, and those rejected for that reason alone."""
    combination_counts = quarantined.groupBy("dataset", "reasons").count()
    exploded = combination_counts.withColumn(
        "reason", F.explode(F.split("reasons", ","))
    )
    only_reason_count = F.when(
        F.col("reason") == F.col("reasons"), F.col("count")
    ).otherwise(0)
    return exploded.groupBy("dataset", "reason").agg(
        F.sum("count").alias("rejected_rows"),
        F.sum(only_reason_count).alias("only_reason_rows"),
    )


def rejection_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report bronze rejection reasons for the four raw datasets so owners can prioritize fixes."""
    datasets = Exports(spark, source_dir).read_all(*BRONZE)
    return count_rejection_reasons(
        union_all(
            bronze.get_rejected_rows(name, df).select(
                F.lit(name).alias("dataset"), "reasons"
            )
            for name, df in datasets.items()
        )
    )


def diff_sales_by_day(old_sales: DataFrame, new_sales: DataFrame) -> DataFrame:
    """Compute kept, dropped and added rows and GMV for each day with sales in either input.

    Whole rows are compared as multisets, so a corrected sale counts as one dropped and one added.
    `gmv_change` is the day's net change in GMV, and `withdrawn` flags days with no sales remaining.
    """
    combined = old_sales.select(*ORDERS, F.lit(False).alias("is_new")).union(
        new_sales.select(*ORDERS, F.lit(True))
    )
    row_counts = combined.groupBy(*ORDERS).agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    old_count = F.col("before")
    new_count = F.col("after")
    amount = F.col("total_amount")
    unchanged_count = F.least(old_count, new_count)
    status_counts = {
        "kept": unchanged_count,
        "dropped": old_count - unchanged_count,
        "added": new_count - unchanged_count,
    }
    return row_counts.groupBy("order_date").agg(
        *(
            F.sum(count).alias(f"{status}_rows")
            for status, count in status_counts.items()
        ),
        *(
            money_sum_or_zero(amount * count).alias(f"{status}_gmv")
            for status, count in status_counts.items()
        ),
        money_sum_or_zero(amount * (new_count - old_count)).alias("gmv_change"),
        (F.sum(new_count) == 0).alias("withdrawn"),
    )


def redelivery_diff(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 3, 25),
    last_day: date = date(2024, 4, 1),
) -> DataFrame:
    """Preview the changes that a backfill from the redelivered orders would make."""
    exports = Exports(spark, source_dir)
    days = list(map(str, date_range(first_day, last_day)))
    dimensions = exports.read_all("customers", "products")
    old_sales, new_sales = (
        silver.build_sales(
            exports.read(dataset).filter(F.col("order_date").isin(days)), **dimensions
        )
        for dataset in ("orders", "order_redelivery")
    )
    return diff_sales_by_day(old_sales, new_sales)
