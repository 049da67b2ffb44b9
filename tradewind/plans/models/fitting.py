"""Fitting and saving linear models.

Features are hashed, so no vocabulary has to be collected, and a null or unseen value adds nothing to
a score. Every feature has low cardinality. The training data is therefore scanned only once, to
aggregate it to one weighted row per combination, and the optimizer iterates over those rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    lower,
    trim,
    when,
)

from tradewind.functions.amounts import zero_if_null, safe_divide
from tradewind.operators.joins import union_all
from tradewind.session import materialize, new_work_dir

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200

_NUM_HASHED_FEATURES = 2**14
_TOLERANCE = 1e-4

Features = Mapping[str, Column]


def normalize_category(name: str) -> Column:
    """Trim and lowercase a categorical column so that case and padding variants map to the same feature."""
    return lower(trim(name))


def log_scale(column: Column | str) -> Column:
    """Apply ``log1p`` to the absolute value of a column that spans orders of magnitude."""
    return log1p(
        F.abs((col(column) if isinstance(column, str) else column).cast("double"))
    )


def bucketize(value: Column) -> Column:
    """Floor a number into a categorical bucket, which lets a linear model fit nonlinear effects."""
    return floor(value).cast("string")


def fit_classifier(
    df: DataFrame,
    features: Features,
    label_col: str,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> str:
    """Fit a logistic regression on the boolean ``label_col``, save it to a new directory and return the path."""
    examples = df.groupBy(
        *_alias_features(features), col(label_col).cast("double").alias("label")
    ).count()
    # One featureless example per class keeps the fit well defined when the training data lacks either class.
    return _fit(
        LogisticRegression(family="binomial", maxIter=max_iterations),
        examples,
        [0.0, 1.0],
        model_dir,
    )


def fit_duration_regressor(
    df: DataFrame,
    features: Features,
    duration_col: str,
    model_dir: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> str:
    """Fit a log-scale regression on a long-tailed, non-negative ``duration_col``, save it and return the path."""
    grouped = df.groupBy(*_alias_features(features))
    examples = materialize(
        grouped.agg(
            avg(log1p(duration_col)).alias("label"), F.count("*").alias("count")
        )
    )
    return _fit(
        LinearRegression(maxIter=max_iterations),
        examples,
        [0.0] if examples.isEmpty() else [],
        model_dir,
    )


def predict_probability(
    df: DataFrame, features: Features, model_dir: str, name: str
) -> DataFrame:
    """Score rows with a model saved by ``fit_classifier``."""
    return _score(df, features, model_dir).select(
        *df.columns, vector_to_array("probability")[1].alias(name)
    )


def predict_duration(
    df: DataFrame, features: Features, model_dir: str, name: str
) -> DataFrame:
    """Score rows with a model saved by ``fit_duration_regressor``."""
    duration = greatest(expm1("prediction"), lit(0.0))
    return _score(df, features, model_dir).select(*df.columns, duration.alias(name))


def _alias_features(features: Features) -> list[Column]:
    return [feature.alias(name) for name, feature in features.items()]


def _fit(
    estimator: Estimator,
    examples: DataFrame,
    prior_labels: Sequence[float],
    model_dir: str | None,
) -> str:
    """Fit a pipeline on rows of features and ``label``, weighted by ``count``. Save it and return the path."""
    spark = examples.sparkSession
    features = examples.drop("label", "count")
    labels = explode(lit(list(prior_labels)).cast("array<double>")).alias("label")
    priors = spark.range(1, numPartitions=1).select(labels, lit(1).alias("count"))
    train_df = materialize(union_all([examples, priors]).hint("rebalance"))
    numeric_cols = [name for name, dtype in features.dtypes if dtype == "double"]
    count, *means = train_df.agg(
        F.sum("count"), *map(_weighted_mean, numeric_cols)
    ).first()
    # The L2 penalty is equivalent to a standard normal prior on each weight, so it weakens with more training data.
    estimator.setParams(
        weightCol="count", regParam=1 / count, standardization=False, tol=_TOLERANCE
    )
    model = Pipeline(
        stages=[
            *_build_encoders(features.columns, dict(zip(numeric_cols, means))),
            estimator,
        ]
    ).fit(train_df)
    if model.stages[-1].summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "The fit used all of its %d iterations and may not have converged.",
            estimator.getMaxIter(),
        )
    model_dir = model_dir or new_work_dir(spark, "model")
    model.save(model_dir)
    return model_dir


def _weighted_mean(name: str) -> Column:
    weight = when(col(name).isNotNull(), col("count"))
    return zero_if_null(safe_divide(F.sum(col(name) * weight), F.sum(weight)))


def _build_encoders(
    feature_cols: Iterable[str], means: Mapping[str, float]
) -> list[Transformer]:
    """Center numeric features on their training means, which mean-imputes nulls, then hash all features."""
    input_cols = [
        f"{name}_centered" if name in means else name for name in feature_cols
    ]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    centered = ", ".join(
        f"{name} - {mean!r}D AS {name}_centered" for name, mean in means.items()
    )
    return (
        [SQLTransformer(statement=f"SELECT *, {centered} FROM __THIS__"), hasher]
        if means
        else [hasher]
    )


def _score(df: DataFrame, features: Features, model_dir: str) -> DataFrame:
    return PipelineModel.load(model_dir).transform(df.withColumns(dict(features)))
