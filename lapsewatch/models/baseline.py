"""A small, interpretable logistic regression used as a baseline for the random forest."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import LABEL_COL
from lapsewatch.models.encoding import FEATURES_COL
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import create_local_dataframe


def fit_logistic_coefficients(
    train: DataFrame, features: Sequence[str], l2_penalty: float = 0.005
) -> DataFrame:
    """Fit coefficients minimizing mean log loss plus ``l2_penalty`` times the squared weights.

    Features are not standardized and the intercept is not regularized. If either class is missing,
    the loss has no minimum and the result is empty. Customers with identical features and label are
    aggregated into one weighted row, which preserves the loss and keeps each iteration cheap.
    """
    weighted_rows = materialize(train.groupBy(*features, LABEL_COL).count())
    terms = []
    if tuple(weighted_rows.agg(F.min(LABEL_COL), F.max(LABEL_COL)).first()) == (0, 1):
        estimator = LogisticRegression(
            labelCol=LABEL_COL,
            weightCol="count",
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-12,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
        model = estimator.fit(assembler.transform(weighted_rows))
        initial_coefs = np.array([model.intercept, *model.coefficients.toArray()])
        refined_coefs = initial_coefs - _newton_step(
            weighted_rows, features, initial_coefs, l2_penalty
        )
        terms = zip(["intercept", *features], refined_coefs.tolist(), strict=True)
    return create_local_dataframe(
        train.sparkSession, terms, "term string, coefficient double"
    )


def _newton_step(
    weighted_rows: DataFrame,
    features: Sequence[str],
    coefficients: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Compute a final Newton step, since the loss is too flat for line search near the minimum."""
    terms = ["1", *features]
    margin = " + ".join(
        f"{c!r}D * {x}" for c, x in zip(coefficients.tolist(), terms, strict=True)
    )
    gradient_exprs = [f"(p - {LABEL_COL}) * {x}" for x in terms]
    hessian_exprs = [f"p * (1 - p) * {x} * {y}" for x in terms for y in terms]
    mean_exprs = [
        f"sum(count * {expr}) / sum(count)" for expr in gradient_exprs + hessian_exprs
    ]
    derivatives = weighted_rows.selectExpr(
        "*", f"1 / (1 + exp(-({margin}))) AS p"
    ).selectExpr(*mean_exprs)
    gradient, *hessian = np.reshape(derivatives.first(), (-1, len(terms)))
    ridge = np.diag([0] + [2 * l2_penalty] * len(features))
    return np.linalg.solve(hessian + ridge, gradient + ridge @ coefficients)
