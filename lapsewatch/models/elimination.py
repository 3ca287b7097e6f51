"""Recursive feature elimination based on random forest importance rather than correlation."""

from collections import Counter
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from lapsewatch.models.encoding import FeatureLayout
from lapsewatch.models.tuning import cross_validate


class Trial(NamedTuple):
    """Results for one feature set: importances in descending order and cross-validated AUC."""

    importances: dict[str, float]
    mean_auc: float | None
    quality_held: bool


def eliminate_features(
    train: DataFrame,
    layout: FeatureLayout,
    estimator: RandomForestClassifier,
    keep_share: float = 0.5,
    tolerance: float = 0.005,
    num_folds: int = 3,
) -> list[Trial]:
    """Iteratively keep the top ``keep_share`` of features by importance until AUC degrades.

    A trial passes if its mean holdout ROC AUC is within ``tolerance`` of the best so far. The last
    passing trial gives the selected features. A categorical feature's one-hot columns are kept or
    dropped together.
    """
    if not 0 < keep_share < 1:
        raise ValueError("keep_share must lie between 0 and 1")
    trials, best_auc = [], 0.0
    while True:
        cv_result = cross_validate(train, layout, estimator, num_folds)
        auc = cv_result.mean_auc
        slot_importances = np.mean(
            [model.featureImportances.toArray() for model in cv_result.classifiers], 0
        )
        importances = Counter(dict.fromkeys(layout.features, 0.0))
        for slot, importance in zip(
            layout.slots, slot_importances.tolist(), strict=True
        ):
            importances[slot.feature] += importance
        within_tolerance = auc is None or auc >= best_auc - tolerance
        trials.append(Trial(dict(importances.most_common()), auc, within_tolerance))
        top_features = importances.most_common(int(len(importances) * keep_share))
        if auc is None or not within_tolerance or not top_features:
            return trials
        best_auc = max(best_auc, auc)
        layout = layout.keep(dict(top_features))
