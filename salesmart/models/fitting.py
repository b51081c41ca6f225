"""Fit linear models on named columns, with fallbacks for insufficient training data."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, stddev_pop, zeroifnull

_SOLVER_PARAMS = {"maxIter": 50, "tol": 1e-5}


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector that Spark's estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def _linear_predictor(model, feature_cols: Sequence[str]) -> Column:
    """Convert a fitted model to a column expression, so scoring stays in whole-stage codegen."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def fit_logistic_regression(examples: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression weighted by ``weight``; return the probability that ``label`` is 1.

    Falls back to the smoothed positive rate if either class is missing.
    """
    positives, total = examples.agg(
        zeroifnull(F.sum(col("label") * col("weight"))), zeroifnull(F.sum("weight"))
    ).first()
    if not 0 < positives < total:
        return lit((positives + 1) / (total + 2))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1 / total, **_SOLVER_PARAMS
    )
    return 1 / (
        1
        + exp(
            -_linear_predictor(
                estimator.fit(with_feature_vector(examples, feature_cols)), feature_cols
            )
        )
    )


def fit_huber_regression(
    examples: DataFrame, feature_cols: Sequence[str], fallback: Column
) -> Column:
    """Fit a Huber regression and return its prediction, which approximates the median ``label``.

    Returns ``fallback`` if there are too few rows or the label is constant. Least squares would be
    skewed by sellers whose revenue drops to zero.
    """
    row_count, label_stddev = examples.agg(count("*"), stddev_pop("label")).first()
    if row_count <= 2 * len(feature_cols) or not label_stddev:
        return fallback
    estimator = LinearRegression(
        loss="huber", epsilon=1.2, regParam=1 / row_count, **_SOLVER_PARAMS
    )
    return _linear_predictor(
        estimator.fit(with_feature_vector(examples, feature_cols)), feature_cols
    )
