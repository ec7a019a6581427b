"""The three standard reports on the marts, and product performance for a date range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import union_with_source
from tillhouse.functions.money import money_sum
from tillhouse.operators.running import sum_of, with_preceding
from tillhouse.plans import gold, serve, silver
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import (
    CUSTOMER_SEGMENTS,
    DAILY_SALES,
    PRODUCT_PERFORMANCE,
    SALES,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.serving import CatalogServingLayer, ServingLayer
from tillhouse.storage.table import Table


def sales_listing(daily_sales: DataFrame) -> DataFrame:
    """Rank the daily sales mart by date, then descending GMV. Ties share a position."""
    sort_keys = [F.col("order_date"), F.desc_nulls_last("gmv")]
    numbered_df = with_preceding(
        daily_sales,
        {"rows_before": sum_of(F.lit(1))},
        order=sort_keys,
        block="order_date",
    )
    rank = 1 + F.min("rows_before").over(Window.partitionBy("order_date", "gmv"))
    output_columns = (
        "order_date",
        "region",
        "category",
        "orders_count",
        "gmv",
        "avg_order_value",
    )
    return numbered_df.select(rank.alias("position"), *output_columns).orderBy(
        *sort_keys, "region", "category"
    )


def segment_totals(customer_segments: DataFrame) -> DataFrame:
    """Return customer count and revenue per segment, ranked by descending revenue."""
    totals = customer_segments.groupBy("segment").agg(
        F.count("*").alias("customers"), money_sum("total_spent").alias("revenue")
    )
    return _rank_by_revenue(totals, "segment")


def category_totals(product_performance: DataFrame) -> DataFrame:
    """Return revenue and items sold per category, ranked by descending revenue."""
    totals = product_performance.groupBy("category").agg(
        money_sum("revenue").alias("revenue"), F.sum("items_sold").alias("items_sold")
    )
    return _rank_by_revenue(totals, "category")


# Maps each report name to its source mart and builder function.
REPORTS = {
    "daily_sales": (DAILY_SALES, sales_listing),
    "segments": (CUSTOMER_SEGMENTS, segment_totals),
    "categories": (PRODUCT_PERFORMANCE, category_totals),
}


def all_reports(serving: ServingLayer) -> DataFrame:
    """Return the union of the three reports in order, reading only the serving tables."""
    reports = {
        name: build_report(serving.read(mart)).withColumnRenamed("gmv", "revenue")
        for name, (mart, build_report) in REPORTS.items()
    }
    dimensions = ("position", "order_date", "region", "category", "segment")
    measures = ("orders_count", "customers", "items_sold", "revenue", "avg_order_value")
    combined_df = union_with_source(reports, "report").select(
        "report", *dimensions, *measures
    )
    return combined_df.orderBy(
        F.array_position(F.lit(list(REPORTS)), F.col("report")), *dimensions
    )


def served_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the marts, load the serving tables and return all three reports from them."""
    lake = Lake.scratch(spark)
    gold.publish(
        lake, materialize(silver.build_sales_from_exports(Exports(spark, source_dir)))
    )
    serving = CatalogServingLayer.private(lake)
    serving.create()
    serve.refresh(lake, serving)
    return all_reports(serving)


def report_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the daily sales mart and return it in report order."""
    return sales_listing(_materialise_mart(Exports(spark, source_dir), DAILY_SALES))


def report_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer mart and aggregate it by segment."""
    return segment_totals(
        _materialise_mart(Exports(spark, source_dir), CUSTOMER_SEGMENTS)
    )


def report_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the product mart and aggregate it by category."""
    return category_totals(
        _materialise_mart(Exports(spark, source_dir), PRODUCT_PERFORMANCE)
    )


def product_performance_between(
    lake: Lake, first_day: date, last_day: date
) -> DataFrame:
    """Compute the product mart for an inclusive date range, using partition pruning on silver."""
    in_range = F.col("order_date").between(first_day, last_day)
    return gold.product_performance(lake.read(SALES).filter(in_range))


def date_range_products(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2024, 2, 1),
    last_day: date = date(2024, 2, 29),
) -> DataFrame:
    """Write the sales partitioned by date and return product performance for a date range."""
    lake = silver.create_lake_with_sales(Exports(spark, source_dir))
    return product_performance_between(lake, first_day, last_day)


def _rank_by_revenue(totals: DataFrame, dimension: str) -> DataFrame:
    """Rank by descending revenue. A global window is safe with one row per segment or category."""
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("revenue")))
    return totals.select(rank.alias("position"), "*").orderBy("position", dimension)


def _materialise_mart(exports: Exports, mart: Table) -> DataFrame:
    mart_df = gold.MARTS[mart].build(silver.build_sales_from_exports(exports))
    return Lake.scratch(exports.spark).store(mart, mart_df)
