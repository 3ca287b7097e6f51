"""Decompose random forest predictions into contributions along each row's decision paths.

Each step from a node to its child changes the churn probability. A tree's prediction is the root
probability plus these changes, so summing them by feature gives the feature contributions.
"""

from collections import ChainMap
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.encoding import FEATURES_COL
from lapsewatch.sources import storage

# Batch scoring evaluates every node, while row-wise scoring only visits the row's decision paths.
# Batch scoring is therefore limited to forests of this many nodes, e.g. 500 trees of depth 3.
_BATCH_NODES = 7_500


class PathStep(NamedTuple):
    """The split condition for a node at ``depth``: whether a feature is ``above`` a threshold.

    The root has depth 0, no condition, and its full churn probability as ``change``.
    """

    depth: int
    change: float
    slot: int | None = None
    threshold: float | None = None
    above: bool | None = None


def read_path_steps(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[PathStep]:
    """Return the path steps of every tree in depth-first order."""
    steps = []
    for nodes_by_id in _read_trees(spark, forest):
        steps.append(PathStep(0, _churn_probability(nodes_by_id[0])))
        steps.extend(_iter_subtree_steps(nodes_by_id, nodes_by_id[0], 1))
    return steps


def add_path_contributions(
    features_df: DataFrame,
    output_col: str,
    steps: Sequence[PathStep],
    place: Callable[[PathStep], int],
    output_size: int,
) -> DataFrame:
    """Add an array of ``output_size`` contributions, summing each row's steps by ``place(step)``."""
    slots = sorted({step.slot for step in steps if step.depth}) or [0]
    slot_to_index = {slot: index for index, slot in enumerate(slots)}
    # Capture plain tuples in a closure so that executors do not need this package installed.
    step_tuples = [
        (
            step.depth,
            slot_to_index.get(step.slot),
            step.threshold,
            step.above,
            step.change,
            place(step),
        )
        for step in steps
    ]

    @F.arrow_udf("array<double>")
    def sum_contributions(batch: pa.Array) -> pa.Array:
        values = batch.flatten().to_numpy().reshape(len(batch), len(slots)).T.copy()
        totals = np.zeros((output_size, len(batch)))
        path_masks = {0: np.ones(len(batch), dtype=bool)}
        for depth, feature_index, threshold, above, change, output_index in step_tuples:
            if depth:
                split_mask = (
                    values[feature_index] > threshold
                    if above
                    else values[feature_index] <= threshold
                )
                path_masks[depth] = path_masks[depth - 1] & split_mask
            totals[output_index] += change * path_masks[depth]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * output_size
        return pa.ListArray.from_arrays(offsets, totals.T.ravel())

    sliced_df = VectorSlicer(
        inputCol=FEATURES_COL, outputCol="_used", indices=slots
    ).transform(features_df)
    return sliced_df.withColumn(
        output_col, sum_contributions(vector_to_array("_used"))
    ).drop("_used")


def build_batch_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Callable[[Column], Column] | None:
    """Build a function that maps a vector column to the forest's exact churn probabilities.

    Each split is vectorized over a batch of rows. Returns None if the forest is too large or
    splits on a categorical feature with more than two categories.
    """
    if forest.totalNumNodes > _BATCH_NODES:
        return None
    trees = _read_trees(spark, forest)
    if any(node.split.numCategories > 2 for tree in trees for node in tree.values()):
        return None
    extract_features, tree_predictors, _ = _build_tree_evaluators(
        trees, forest.numFeatures
    )

    @F.arrow_udf("double")
    def churn_probability(batch: pa.Array) -> pa.Array:
        features = extract_features(batch)
        totals = np.zeros((len(batch), 2))
        for predict in tree_predictors:
            totals += predict(features)
        return pa.array(totals[:, 1] / (totals[:, 0] + totals[:, 1]))

    return lambda vectors: churn_probability(F.unwrap_udt(vectors))


def swapped_scores(
    spark: SparkSession,
    forest: RandomForestClassificationModel,
    own: Column,
    donor: Column,
    swaps: Sequence[Collection[int]],
) -> Column:
    """Score ``own`` once per set of feature slots, replacing those slots with ``donor`` values.

    Each tree is evaluated once, then again only for swaps that affect its split features. Tree
    predictions are summed in the forest's order, so the probabilities match the model's exactly.
    """
    extract_features, tree_predictors, slots_by_tree = _build_tree_evaluators(
        _read_trees(spark, forest), forest.numFeatures
    )
    swaps_by_tree = [
        [slots.intersection(swap) for swap in swaps] for slots in slots_by_tree
    ]

    @F.arrow_udf("array<double>")
    def score_swaps(original_batch: pa.Array, donor_batch: pa.Array) -> pa.Array:
        original_features = extract_features(original_batch)
        donor_features = extract_features(donor_batch)
        num_swaps = len(swaps_by_tree[0])
        totals = np.zeros((num_swaps, len(original_batch), 2))
        for predict, tree_swaps in zip(tree_predictors, swaps_by_tree, strict=True):
            baseline = predict(original_features)
            for total, slots in zip(totals, tree_swaps, strict=True):
                swapped_features = ChainMap(
                    {slot: donor_features[slot] for slot in slots}, original_features
                )
                total += predict(swapped_features) if slots else baseline
        probabilities = totals[..., 1] / (totals[..., 0] + totals[..., 1])
        offsets = np.arange(len(original_batch) + 1, dtype=np.int32) * num_swaps
        return pa.ListArray.from_arrays(offsets, probabilities.T.ravel())

    return score_swaps(F.unwrap_udt(own), F.unwrap_udt(donor))


def _build_tree_evaluators(
    trees: Sequence[Mapping[int, Row]], num_features: int
) -> tuple[Callable, list[Callable], list[set[int]]]:
    """Return a batch feature extractor, a predictor per tree, and the slots each tree splits on."""
    splits_by_tree = [
        {
            node_id: (*_parse_split(node), node.leftChild, node.rightChild)
            for node_id, node in _internal_nodes(tree)
        }
        for tree in trees
    ]
    node_probabilities = [
        np.array([_class_probabilities(tree[node_id]) for node_id in range(len(tree))])
        for tree in trees
    ]
    slots_by_tree = [{slot for slot, *_ in tree.values()} for tree in splits_by_tree]
    used_slots = sorted(set().union(*slots_by_tree))
    # Map all unused feature slots to one extra index, whose values are discarded.
    slot_to_index = np.full(num_features, len(used_slots))
    slot_to_index[used_slots] = range(len(used_slots))
    # Node IDs are depth-first, so a right leaf's ID minus a left leaf's is never negative.
    node_id_type = np.min_scalar_type(max(map(len, trees))).type

    # Capture plain values in closures so that executors do not need this package installed.
    def extract_features(vectors: pa.StructArray) -> dict[int, np.ndarray]:
        _, _, indices, values = vectors.flatten()
        lengths = values.value_lengths().to_numpy()
        row_indices = np.repeat(np.arange(len(vectors)), lengths)
        slots = np.arange(len(row_indices)) - (lengths.cumsum() - lengths)[row_indices]
        is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)
        slots[is_sparse[row_indices]] = indices.flatten().to_numpy()
        feature_matrix = np.zeros((len(used_slots) + 1, len(vectors)))
        feature_matrix[slot_to_index[slots], row_indices] = values.flatten().to_numpy()
        return dict(zip(used_slots, feature_matrix[:-1], strict=True))

    def find_leaf_ids(
        tree: dict, features: Mapping[int, np.ndarray], node: int = 0
    ) -> np.ndarray:
        if node not in tree:
            return node_id_type(node)
        slot, threshold, left_is_above, left, right = tree[node]
        at_or_below = features[slot] <= threshold
        goes_right = (at_or_below if left_is_above else ~at_or_below).view(np.uint8)
        left_leaf_ids = find_leaf_ids(tree, features, left)
        return left_leaf_ids + goes_right * (
            find_leaf_ids(tree, features, right) - left_leaf_ids
        )

    def predict_tree(
        tree: dict, probabilities: np.ndarray, features: Mapping[int, np.ndarray]
    ) -> np.ndarray:
        return probabilities.take(find_leaf_ids(tree, features), axis=0)

    return (
        extract_features,
        [
            partial(predict_tree, *tree)
            for tree in zip(splits_by_tree, node_probabilities, strict=True)
        ],
        slots_by_tree,
    )


def _read_trees(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict[int, Row]]:
    """Read each tree's nodes by ID from the saved model, the only public way to access them."""
    with storage.scratch_folder(spark, "forest") as temp_dir:
        forest.save(f"{temp_dir}/model")
        nodes = (
            spark.read.parquet(f"{temp_dir}/model/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    trees = groupby(sorted(nodes, key=_tree_id), key=_tree_id)
    return [{node.id: node for node in tree_nodes} for _, tree_nodes in trees]


def _internal_nodes(tree: Mapping[int, Row]) -> list[tuple[int, Row]]:
    return [(node_id, node) for node_id, node in tree.items() if node.leftChild >= 0]


def _parse_split(node: Row) -> tuple[int, float, bool]:
    """Return a split's feature slot, its threshold, and whether values above it go left."""
    slot, (value,), num_categories = node.split
    # Continuous features go left up to the threshold; binary ones if they match the listed value.
    return (slot, value, False) if num_categories < 0 else (slot, 0.5, value == 1)


def _class_probabilities(node: Row) -> list[float]:
    retained, churned = node.impurityStats
    return [
        count / (retained + churned) if count else 0.0 for count in (retained, churned)
    ]


def _iter_subtree_steps(
    nodes: Mapping[int, Row], parent: Row, depth: int
) -> Iterator[PathStep]:
    if parent.leftChild < 0:
        return
    slot, threshold, left_is_above = _parse_split(parent)
    left = nodes[parent.leftChild]
    right = nodes[parent.rightChild]
    for child, above in ((left, left_is_above), (right, not left_is_above)):
        yield PathStep(
            depth,
            _churn_probability(child) - _churn_probability(parent),
            slot,
            threshold,
            above,
        )
        yield from _iter_subtree_steps(nodes, child, depth + 1)


def _churn_probability(node: Row) -> float:
    retained, churned = node.impurityStats
    return churned / (retained + churned) if churned else 0.0


def _tree_id(node: Row) -> int:
    return node.treeID
