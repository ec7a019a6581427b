"""Logistic regression training, scoring and holdout evaluation shared by the risk models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import create_literal_df

_NUM_HASH_FEATURES = 512
_RISK_DIGITS = 4


def fit_risk_model(
    examples: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    labels: Sequence[str] = (),
) -> PipelineModel:
    """Fit a binary logistic regression on numeric and categorical (`labels`) feature columns.

    Categorical features are hashed, so unseen values need no special handling. Two dummy rows with
    near-zero weight keep the model well-defined when a class is missing from the training data.
    """
    dummy_rows = [(0, 1e-3), (1, 1e-3)]
    dummy_rows = create_literal_df(
        examples.sparkSession, dummy_rows, {"label": "int", "weight": "double"}
    )
    weighted = examples.withColumns(
        {"label": F.col(target_col).cast("int"), "weight": F.lit(1.0)}
    )
    training = weighted.unionByName(dummy_rows, allowMissingColumns=True).fillna(
        0, list(numeric_cols)
    )

    stages, input_cols = [], list(numeric_cols)
    if labels:
        stages.append(
            FeatureHasher(
                inputCols=labels, outputCol="slots", numFeatures=_NUM_HASH_FEATURES
            )
        )
        input_cols.append("slots")
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    stages.append(LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5))
    return Pipeline(stages=stages).fit(training)


def with_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted probability of the positive class as `risk`."""
    return model.transform(df).withColumn("risk", vector_to_array("probability")[1])


def evaluate_risk(scored: DataFrame, target_col: str) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics from a 10,001-bin histogram of risk scores."""
    positives = F.col("happened")
    negatives = F.col("spared")
    histogram = scored.groupBy(F.round("risk", _RISK_DIGITS).alias("level")).agg(
        F.count_if(target_col).alias("happened"),
        F.count_if(~F.col(target_col)).alias("spared"),
    )
    negatives_below = F.sum(negatives).over(Window.orderBy("level")) - negatives / 2
    row_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    metrics = histogram.withColumn("outranked", negatives_below).agg(
        F.zeroifnull(row_count).alias("rows"),
        F.try_divide(F.sum(positives * F.col("outranked")), pair_count).alias(
            "area_under_roc"
        ),
        F.try_divide(F.sum((positives + negatives) * F.col("level")), row_count).alias(
            "mean_risk"
        ),
        F.try_divide(F.sum(positives), row_count).alias("actual_share"),
    )
    return metrics.first().asDict()
