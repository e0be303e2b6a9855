"""Logistic regression, trained with Spark ML and applied as a plain column expression."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

# The L2 penalty is this value divided by the number of examples, so it only matters when data is scarce.
PRIOR_STRENGTH = 4.0


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model whose log-odds are `intercept` plus each feature column times its coefficient."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability, rounded to hide floating-point noise from gradient summation order."""
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        return F.round(sigmoid(sum(terms, lit(self.intercept))), 8)


def fit_logistic_regression(
    training_data: DataFrame, num_features: int, sparse: bool = False
) -> tuple[float, list[float]]:
    """Fit on all rows of `features` vectors, 0/1 `label` and `weight`, and return the intercept and coefficients.

    Falls back to a smoothed base rate unless both classes are present. Use `sparse` for binary indicator
    features: their coefficients are constrained to be non-negative, and rarer features are shrunk more.
    """
    totals = training_data.agg(
        F.sum("weight"), F.sum(col("weight") * col("label"))
    ).first()
    total_weight, positive_weight = (value or 0.0 for value in totals)
    if positive_weight in (0, total_weight) or not num_features:
        return (
            math.log((positive_weight + 0.5) / (total_weight - positive_weight + 0.5)),
            [0.0] * num_features,
        )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / total_weight,
        family="binomial",
        tol=1e-4,
    )
    if sparse:
        # Standardization would under-penalize rare features. Penalize each as if it occurred in half the examples.
        estimator.setStandardization(False).setRegParam(
            0.25 * estimator.getRegParam()
        ).setTol(1e-7).setMaxIter(1000)
        estimator.setLowerBoundsOnCoefficients(
            Matrices.dense(1, num_features, [0.0] * num_features)
        )
    model = estimator.fit(training_data)
    return model.intercept, model.coefficients.toArray().tolist()


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label: str, weight: str | None = None
) -> LogisticModel:
    """Fit a model that predicts the boolean `label` from non-null numeric `features`.

    `weight` names an optional column holding the number of examples each row represents.
    """
    training_data = examples.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        col(label).cast("double").alias("label"),
        (col(weight) if weight else lit(1)).cast("double").alias("weight"),
    )
    intercept, coefficients = fit_logistic_regression(training_data, len(features))
    return LogisticModel(intercept, dict(zip(features, coefficients)))
