"""Binary classifier shared by the account models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_REG_PARAM = 0.01
_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4
_PROBABILITY_DECIMALS = 8


def fit_logistic_regression(
    examples: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return P(`label`) as a column expression over `features`.

    Falls back to the Laplace-smoothed positive rate if either class is absent. Model predictions
    are rounded so that task completion order does not affect the last digits.
    """
    row_count, positive_count = examples.agg(F.count("*"), F.count_if(label)).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    training_data = examples.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    estimator = LogisticRegression(
        regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    model = estimator.fit(training_data)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return F.round(1 / (1 + F.exp(-log_odds)), _PROBABILITY_DECIMALS)
