"""A fitted classifier bundled with the feature selection and encoding used to train it."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    FMClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    NaiveBayesModel,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import cache_capacity
from lapsewatch.defaults import PROBABILITY_COL, SPLITS
from lapsewatch.models import learners, tree_paths
from lapsewatch.models.encoding import FEATURES_COL, FeatureLayout
from lapsewatch.operators.cleaning import CustomerTables
from lapsewatch.operators.snapshots import (
    SPLIT_COLUMN,
    repartition_by_customer,
    out_of_time_split,
)
from lapsewatch.sources import storage

_MODEL_CLASSES = {
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
    "logistic": LogisticRegressionModel,
    "tree": DecisionTreeClassificationModel,
    "bayes": NaiveBayesModel,
    "perceptron": MultilayerPerceptronClassificationModel,
    "factorization": FMClassificationModel,
}


@dataclass(frozen=True)
class ChurnModel:
    """Predicts churn for snapshot rows from any date."""

    layout: FeatureLayout
    classifier: ProbabilisticClassificationModel

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        layout: FeatureLayout,
        estimator: ProbabilisticClassifier,
        num_partitions: int | None = None,
    ) -> "ChurnModel":
        """Fit the estimator on all rows of a labeled snapshot."""
        return cls(
            layout, learners.fit(estimator, layout.encode(train), num_partitions)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        """Load a model written by :meth:`save`."""
        layout = FeatureLayout.from_json(
            storage.read_text(spark, f"{path}/layout.json")
        )
        (model_type,) = _MODEL_CLASSES.keys() & storage.list_dir(spark, path)
        return cls(layout, _MODEL_CLASSES[model_type].load(f"{path}/{model_type}"))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a fully written model exists at ``path``."""
        return storage.exists(spark, f"{path}/layout.json")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier in Spark ML format, then the layout, to a new directory."""
        model_type = next(
            name
            for name, model_cls in _MODEL_CLASSES.items()
            if isinstance(self.classifier, model_cls)
        )
        self.classifier.save(f"{path}/{model_type}")
        storage.write_text(spark, f"{path}/layout.json", self.layout.to_json())

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of churn and the 0/1 ``prediction``."""
        encoded = self.layout.encode(df)
        if self._batch_scorer:
            scored = encoded.withColumn(
                PROBABILITY_COL, self._batch_scorer(F.col(FEATURES_COL))
            )
        else:
            scored = learners.with_probability(self.classifier, encoded)
        return learners.with_prediction(scored.drop(FEATURES_COL))

    def importances(self, spark: SparkSession, top_n: int | None = None) -> DataFrame:
        """Rank a tree model's feature slots by descending impurity-based importance.

        Returns all slots, or only the first ``top_n`` if given.
        """
        names = [slot.name for slot in self.layout.slots]
        return learners.rank_importances(spark, self.classifier, names, top_n)

    @cached_property
    def _batch_scorer(self) -> Callable[[Column], Column] | None:
        if not isinstance(self.classifier, RandomForestClassificationModel):
            return None
        return tree_paths.build_batch_scorer(SparkSession.active(), self.classifier)


class Experiment:
    """A ``train`` snapshot and an optional later ``validation`` snapshot, materialized once.

    They are stored in columnar format, partitioned by split, so later passes read only what they
    need. The layout and models are fitted on training rows only.
    """

    def __init__(
        self,
        tables: CustomerTables,
        days: Mapping[str, date] = SPLITS,
        bounded: bool = False,
    ):
        scratch_path = storage.new_scratch_path(tables.customers.sparkSession, "splits")
        splits = out_of_time_split(repartition_by_customer(tables), days, bounded)
        self.splits = storage.write_table(splits, scratch_path, SPLIT_COLUMN)
        self.train = self.splits.where(f"{SPLIT_COLUMN} = 'train'").drop(SPLIT_COLUMN)
        self.validation = self.splits.where(f"{SPLIT_COLUMN} = 'validation'").drop(
            SPLIT_COLUMN
        )

    @cached_property
    def layout(self) -> FeatureLayout:
        """The features left after correlation pruning, plus one-hot encoded region and street."""
        return FeatureLayout.learn(self.train)

    def fit(self, estimator: ProbabilisticClassifier | None = None) -> ChurnModel:
        """Fit an estimator (by default, the standard random forest) on the training split."""
        num_rows = self.train.count()
        num_slots = len(self.layout.slots)
        capacity = cache_capacity(self.train.sparkSession)
        configured = learners.with_node_cache(
            estimator or learners.forest(), num_rows, num_slots, capacity
        )
        return ChurnModel.fit(self.train, self.layout, configured)
