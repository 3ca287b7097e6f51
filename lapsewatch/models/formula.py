"""A random forest churn model defined by an R-style formula and saved as one Spark ML pipeline."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
)
from lapsewatch.models import encoding, learners
from lapsewatch.models.encoding import FEATURES_COL, MAX_CATEGORIES
from lapsewatch.operators.snapshots import CATEGORICAL_FEATURES

ALL_FEATURES_FORMULA = f"{LABEL_COL} ~ . - {CUSTOMER_ID_COL}"

_TARGET_COL = "_target"
_ROW_COL = "_row"


@dataclass(frozen=True)
class FormulaModel:
    """A fitted ``RFormula`` encoder and the classifier trained on its feature vectors.

    String columns and street ids are always treated as categorical. Null and unseen categories
    encode as all zeros. Date and timestamp columns are ignored.
    """

    encoder: RFormulaModel
    classifier: ProbabilisticClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        formula: str,
        estimator: ProbabilisticClassifier,
        max_categories: int = MAX_CATEGORIES,
    ) -> "FormulaModel":
        """Fit a model from a formula such as ``churned ~ a + b:c``, whose label is a 0/1 column.

        The model stores every category, so exceeding ``max_categories`` raises ``ValueError``.
        """
        temporal_cols = [
            name
            for name, dtype in train_df.dtypes
            if dtype.startswith(("date", "timestamp"))
        ]
        prepared = _with_category_labels(train_df.drop(*temporal_cols))
        encoding.validate_cardinality(
            prepared, _categorical_columns(prepared), max_categories
        )
        encoder = RFormula(
            formula=formula, labelCol=_TARGET_COL, handleInvalid="keep"
        ).fit(prepared)
        features_df = encoder.transform(prepared).withColumn(
            LABEL_COL, F.col(_TARGET_COL)
        )
        return cls(encoder, learners.fit(estimator, features_df))

    @classmethod
    def load(cls, path: str) -> "FormulaModel":
        """Load a model written by :meth:`save`."""
        return cls(*PipelineModel.load(path).stages)

    def save(self, path: str) -> None:
        """Save the formula, categories and classifier to a new directory."""
        PipelineModel([self.encoder, self.classifier]).save(path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``, with slot names in its metadata."""
        prepared = _with_category_labels(df.withColumn(_ROW_COL, F.struct("*")))
        return self.encoder.transform(prepared).select(f"{_ROW_COL}.*", FEATURES_COL)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of the formula's label and the 0/1 ``prediction``."""
        scored_df = learners.with_prediction(
            learners.with_probability(self.classifier, self.encode(df))
        )
        return scored_df.select(*df.columns, PROBABILITY_COL, PREDICTION_COL)


def _categorical_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype == "string" or name in CATEGORICAL_FEATURES
    ]


def _with_category_labels(df: DataFrame) -> DataFrame:
    """Cast categorical columns to strings.

    Spark ML rejects empty labels, so empty and space-only values are padded with one extra space.
    """
    return df.withColumns(
        {
            name: F.regexp_replace(F.col(name).cast("string"), r"\A *+\z", "$0 ")
            for name in _categorical_columns(df)
        }
    )
