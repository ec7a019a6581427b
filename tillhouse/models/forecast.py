"""Forecast daily GMV per category as the category level times shop-wide weekday seasonality.

Both components are medians, making them robust to promotions and outages in the training window.
Seasonality is shared because small categories have too few sales to estimate their own.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.store import ModelStore
from tillhouse.operators.series import daily_gmv
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.layout import GMV_FORECAST
from tillhouse.storage.scratch import materialize

MODEL = "gmv_forecast"


def forecast(
    lake: Lake,
    sales: DataFrame,
    cutoff: date,
    training_days: int = 91,
    horizon_days: int = 28,
) -> DataFrame:
    """Write and return forecast and actual GMV from the cutoff onward, and record error metrics."""
    first_day = cutoff - timedelta(training_days)
    last_day = cutoff + timedelta(horizon_days - 1)
    is_training = F.col("order_date").between(first_day, cutoff - timedelta(1))
    daily_sales = sales.groupBy("category", "order_date")
    daily_sales = materialize(
        daily_sales.agg(F.sum("total_amount").alias("total_amount"))
    )
    known_category_sales = daily_sales.join(
        daily_sales.filter(is_training), "category", "left_semi"
    )
    series = daily_gmv(known_category_sales, ["category"], first_day, last_day)
    series = materialize(series.withColumn("weekday", F.weekday("order_date")))

    training = series.filter(is_training).withColumn("gmv", F.col("gmv").cast("double"))
    daily_totals = training.groupBy("order_date", "weekday").agg(
        F.sum("gmv").alias("gmv")
    )
    seasonality = daily_totals.groupBy("weekday").agg(F.median("gmv").alias("usual"))
    levels = training.join(seasonality, "weekday").groupBy("category")
    levels = levels.agg(
        F.zeroifnull(F.median(F.try_divide("gmv", "usual"))).alias("level"),
        F.avg("gmv").alias("mean_gmv"),
    )
    holdout = (
        series.filter(~is_training)
        .join(seasonality, "weekday")
        .join(levels, "category")
    )
    holdout = holdout.withColumnRenamed("gmv", "actual_gmv")
    holdout = materialize(
        holdout.withColumn("forecast_gmv", F.col("level") * F.col("usual"))
    )

    errors = holdout.agg(
        F.sum(F.abs(F.col("forecast_gmv") - F.col("actual_gmv"))).alias("model_error"),
        F.sum(F.abs(F.col("mean_gmv") - F.col("actual_gmv"))).alias("baseline_error"),
    )
    ModelStore(lake, MODEL).record_quality(errors.first().asDict())
    return lake.store(GMV_FORECAST, holdout)


def gmv_forecast(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Forecast four weeks of GMV, training on the 13 weeks before the cutoff."""
    return forecast(
        Lake.scratch(spark),
        build_sales_from_exports(Exports(spark, source_dir)),
        cutoff,
    )
