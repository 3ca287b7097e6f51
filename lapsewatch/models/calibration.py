"""Calibrate scores to churn rates. A shallow forest ranks well but its scores stay near the mean."""

from dataclasses import dataclass

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
)
from lapsewatch.functions.aggregates import alias_expressions
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.encoding import FeatureLayout
from lapsewatch.models.tuning import fold_of

RAW_PROBABILITY_COL = "raw_probability"

# Spark runs the last step of an isotonic fit in one task, so pass one weighted point per score bin.
SCORE_BINS = 2_000


@dataclass(frozen=True)
class CalibratedModel:
    """A churn model with an isotonic (non-decreasing) mapping from scores to churn rates."""

    model: ChurnModel
    mapping: IsotonicRegressionModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        layout: FeatureLayout,
        estimator: ProbabilisticClassifier,
        num_folds: int = 4,
        score_bins: int = SCORE_BINS,
    ) -> "CalibratedModel":
        """Fit the model on all but one fold of customers, and calibrate it on the holdout fold.

        Every holdout customer contributes to one of ``score_bins`` equal-width score bins.
        """
        is_holdout = fold_of(CUSTOMER_ID_COL, num_folds) == 0
        model = ChurnModel.fit(train.where(~is_holdout), layout, estimator)
        bin_aggs = {
            RAW_PROBABILITY_COL: f"avg({PROBABILITY_COL})",
            LABEL_COL: f"avg({LABEL_COL})",
            "size": "count(*)",
        }
        bins = model.score(train.where(is_holdout)).groupBy(
            F.floor(F.col(PROBABILITY_COL) * score_bins)
        )
        regression = IsotonicRegression(
            featuresCol=RAW_PROBABILITY_COL,
            labelCol=LABEL_COL,
            weightCol="size",
            predictionCol=PROBABILITY_COL,
        )
        return cls(model, regression.fit(bins.agg(*alias_expressions(bin_aggs))))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's ``raw_probability`` and the calibrated ``probability``."""
        raw_scores = self.model.score(df).withColumnRenamed(
            PROBABILITY_COL, RAW_PROBABILITY_COL
        )
        calibrated = self.mapping.transform(raw_scores.drop(PREDICTION_COL))
        return calibrated.withColumn(
            PROBABILITY_COL, F.least(PROBABILITY_COL, F.lit(1.0))
        )
