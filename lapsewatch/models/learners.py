"""Spark ML classifiers configured for the churn label, with training and scoring helpers."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.concurrency import fits_in_cache
from lapsewatch.defaults import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
    SEED,
)
from lapsewatch.models.encoding import FEATURES_COL
from lapsewatch.sources.storage import materialize
from lapsewatch.sources.tables import create_local_dataframe

NUM_TREES = 150
MAX_DEPTH = 3
DECISION_THRESHOLD = 0.5
MIN_PARTITIONS = 4
# Tree learners cache 1-3 KB per row, and each task reads a whole cached partition.
ROWS_PER_PARTITION = 100_000

# Each row updates the statistics of all nodes being split. With node groups that fit in the CPU
# cache, a 500-tree forest needs a few more passes over the cached rows but takes 25% less time.
_NODE_GROUP_MB = 1

# Approximate cached sizes. The per-row cost covers a sparse vector, or the object overhead of a
# tree learner's arrays.
_ROW_BYTES = 200
_INT_BYTES = 4

# Number of passes whose node ids Spark keeps cached.
_NODE_ID_PASSES = 3

# Declaring both classes saves one pass per fit, and keeps both even if one is absent from the data.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class _LazyForestModel(RandomForestClassificationModel):
    """A random forest model that creates the Python wrappers for its trees lazily.

    PySpark 4.1 builds them during parameter discovery, at about 80 JVM calls per tree. That
    discovery skips plain properties.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


def forest(
    num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest with Gini impurity, 32 bins, bootstrapping and no class weights."""
    estimator = _LazyForestClassifier(
        labelCol=LABEL_COL, numTrees=num_trees, maxDepth=max_depth, seed=seed
    )
    return estimator.setMaxMemoryInMB(_NODE_GROUP_MB)


def boosted_trees(num_trees: int = 10, max_depth: int = MAX_DEPTH) -> GBTClassifier:
    """Create a gradient-boosted trees classifier.

    Each tree costs one pass per level, so this uses few trees and a high learning rate.
    """
    return GBTClassifier(
        labelCol=LABEL_COL,
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=SEED,
    )


def logistic(penalty: float = 0.01) -> LogisticRegression:
    """Create a logistic regression with an L2 (ridge) penalty on standardised inputs."""
    return LogisticRegression(labelCol=LABEL_COL, regParam=penalty, tol=1e-4)


def repartition_deterministically(
    features_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition and sort the training rows by customer id, then materialize them.

    Spark draws bootstrap samples per partition, so the same data and seed would otherwise give
    different models under different settings. The default partition count scales with row count.
    """
    target_partitions = num_partitions or max(
        ceil(features_df.count() / ROWS_PER_PARTITION), MIN_PARTITIONS
    )
    return materialize(
        features_df.repartition(
            target_partitions, CUSTOMER_ID_COL
        ).sortWithinPartitions(CUSTOMER_ID_COL)
    )


def fit(
    estimator: ProbabilisticClassifier,
    features_df: DataFrame,
    num_partitions: int | None = None,
) -> ProbabilisticClassificationModel:
    """Fit the estimator reproducibly on labelled customer feature vectors."""
    return fit_partitioned(
        estimator,
        repartition_deterministically(
            features_df.select(CUSTOMER_ID_COL, FEATURES_COL, LABEL_COL), num_partitions
        ),
    )


def fit_partitioned(
    estimator: ProbabilisticClassifier, partitioned_df: DataFrame
) -> ProbabilisticClassificationModel:
    """Fit the estimator on the output of :func:`repartition_deterministically`.

    The estimator is copied first, so threads can share both arguments.
    """
    estimator_copy = (
        estimator.copy().setFeaturesCol(FEATURES_COL).setLabelCol(LABEL_COL)
    )
    return estimator_copy.fit(
        partitioned_df.select(FEATURES_COL, LABEL_COL).withMetadata(
            LABEL_COL, _BINARY_LABEL_METADATA
        )
    )


def cached_row_bytes(estimator: ProbabilisticClassifier, num_slots: int) -> int:
    """Estimate the bytes cached per row during training.

    Tree learners store one bin per slot, and forests also store one sample count per tree.
    """
    num_bins = num_slots if estimator.hasParam("maxBins") else 0
    num_trees = (
        estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 0
    )
    cached_passes = (
        min(estimator.getMaxDepth(), _NODE_ID_PASSES) if _caches_nodes(estimator) else 0
    )
    return _ROW_BYTES + _INT_BYTES * (num_bins + num_trees + cached_passes * num_trees)


def with_node_cache(
    estimator: ProbabilisticClassifier, num_rows: int, num_slots: int, capacity: int
) -> ProbabilisticClassifier:
    """Return the estimator, with node id caching enabled on a copy if it is a forest and they fit.

    Caching avoids traversing each tree again after the first pass, and produces the same trees.
    """
    if not isinstance(estimator, RandomForestClassifier) or estimator.getMaxDepth() < 2:
        return estimator
    caching_estimator = estimator.copy().setCacheNodeIds(True)
    return (
        caching_estimator
        if fits_in_cache(
            num_rows * cached_row_bytes(caching_estimator, num_slots), capacity
        )
        else estimator
    )


def with_probability(
    classifier: ProbabilisticClassificationModel, features_df: DataFrame
) -> DataFrame:
    """Score the feature vectors and add the churn ``probability``."""
    churn_probability = vector_to_array(classifier.getProbabilityCol())[1]
    scored_df = classifier.transform(features_df).withColumn(
        PROBABILITY_COL, churn_probability
    )
    return scored_df.drop(
        classifier.getRawPredictionCol(), classifier.getPredictionCol()
    )


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the 0/1 ``prediction`` by thresholding the probability."""
    return scored_df.withColumn(
        PREDICTION_COL, F.expr(f"int({PROBABILITY_COL} > {DECISION_THRESHOLD})")
    )


def rank_importances(
    spark: SparkSession,
    tree_model: ProbabilisticClassificationModel,
    slot_names: Sequence[str],
    top_n: int | None = None,
) -> DataFrame:
    """Rank a tree model's slots by descending impurity-based importance, breaking ties by index."""
    importances = tree_model.featureImportances.toArray().tolist()
    ranked = sorted(range(len(importances)), key=lambda slot: -importances[slot])[
        :top_n
    ]
    return create_local_dataframe(
        spark,
        [
            (rank, slot, slot_names[slot], importances[slot])
            for rank, slot in enumerate(ranked, start=1)
        ],
        "importance_rank int, slot int, slot_name string, importance double",
    )


def _caches_nodes(estimator: ProbabilisticClassifier) -> bool:
    return isinstance(estimator, RandomForestClassifier) and estimator.getCacheNodeIds()
