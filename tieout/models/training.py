"""Train and score linear models on hashed categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from tieout.sources.storage import stage

# Rows before this timestamp form the training set; the rest form the holdout set.
HOLDOUT_START = datetime(2026, 3, 1)

_MAX_ITERATIONS = 40


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    path: str,
    num_features: int,
) -> PipelineModel | None:
    """Fit and save a logistic regression on a boolean label. Return None unless both classes are present."""
    samples = _stored(
        train_df.groupBy(
            *features, col(label_col).cast("double").alias("label")
        ).count()
    )
    num_rows, num_classes = samples.agg(F.sum("count"), count_distinct("label")).first()
    if num_classes < 2:
        return None
    return _fit(
        LogisticRegression(regParam=1 / num_rows), samples, features, path, num_features
    )


def fit_regressor(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    path: str,
    num_features: int,
    prior_rows: int,
) -> PipelineModel | None:
    """Fit and save a ridge regression. Return None if the training set is empty.

    Each category's coefficient is shrunk towards zero as if it had ``prior_rows`` extra rows with the mean label.
    """
    samples = _stored(
        train_df.groupBy(*features).agg(
            avg(label_col).alias("label"), count("*").alias("count")
        )
    )
    std = "sqrt(greatest(0, sum(count * label * label) / sum(count) - pow(sum(count * label) / sum(count), 2)))"
    num_rows, std = samples.selectExpr("sum(count)", std).first()
    if not num_rows:
        return None
    # Spark divides the penalty by the labels' standard deviation, so scale regParam to compensate.
    return _fit(
        LinearRegression(regParam=prior_rows * std / num_rows, solver="l-bfgs"),
        samples,
        features,
        path,
        num_features,
    )


def with_probability(
    df: DataFrame, model: PipelineModel | None, output_col: str
) -> DataFrame:
    """Add a column with the positive-class probability, or 0.5 if ``model`` is None."""
    if model is None:
        return df.withColumn(output_col, lit(0.5))
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_prediction(
    df: DataFrame, model: PipelineModel | None, output_col: str
) -> DataFrame:
    """Add a column with the regressor's prediction, or 0 if ``model`` is None."""
    if model is None:
        return df.withColumn(output_col, lit(0.0))
    return model.transform(df).select(*df.columns, col("prediction").alias(output_col))


def _stored(samples: DataFrame) -> DataFrame:
    """Stage weighted samples (one per distinct example), sorted to make floating-point sums reproducible."""
    return stage(samples.sortWithinPartitions(samples.columns), "training")


def _fit(
    estimator: Predictor,
    samples: DataFrame,
    features: Sequence[str],
    path: str,
    num_features: int,
) -> PipelineModel:
    """Fit, save and reload the pipeline. Feature hashing bounds the model size and gives unseen categories no effect."""
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_features
    )
    estimator.setParams(
        weightCol="count", maxIter=_MAX_ITERATIONS, tol=1e-5, standardization=False
    )
    model = Pipeline(stages=[hasher, estimator]).fit(samples)
    model.write().overwrite().save(path)
    # Reload the model to drop its training summary. The summary references the SparkSession, which cannot be
    # serialized to tasks once it has observed metrics.
    return PipelineModel.load(path)
