"""Segment customers by clustering on recency, frequency and spend (RFM), not fixed thresholds."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.models.store import ModelStore
from tillhouse.plans.silver import build_sales_from_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.lake import Lake
from tillhouse.storage.scratch import materialize

MODEL_NAME = "customer_clusters"

_RFM_FEATURES = ("recency_days", "orders_count", "total_spent")


def fit_clusters(
    lake: Lake, rfm_df: DataFrame, clusters: int = 5, seed: int = 1
) -> None:
    """Fit k-means on log-transformed, standardised RFM features and save the fitted pipeline."""
    scaler = StandardScaler(inputCol="logarithms", outputCol="point", withMean=True)
    kmeans = KMeans(
        featuresCol="point", predictionCol="cluster", k=clusters, seed=seed, tol=0.01
    )
    ModelStore(lake, MODEL_NAME).save(
        Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(rfm_df))
    )


def assign_clusters(lake: Lake, rfm_df: DataFrame) -> DataFrame:
    """Assign each buyer to the nearest `cluster` using the saved model."""
    predictions = (
        ModelStore(lake, MODEL_NAME).load().transform(_with_log_features(rfm_df))
    )
    return predictions.select(*rfm_df.columns, "cluster")


def customer_clusters(
    spark: SparkSession, source_dir: str, clusters: int = 5
) -> DataFrame:
    """Fit the clustering model and return each buyer's RFM metrics and cluster."""
    rfm_df = materialize(
        compute_rfm_metrics(build_sales_from_exports(Exports(spark, source_dir)))
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster", F.lit(0))
    lake = Lake.scratch(spark)
    fit_clusters(lake, rfm_df, clusters)
    return assign_clusters(lake, rfm_df)


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    return rfm_df.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log1p, _RFM_FEATURES)))
    )
