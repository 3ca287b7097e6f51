"""A versioned registry of churn models with champion/challenger promotion."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import map_concurrently
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.metrics import roc_auc
from lapsewatch.sources import storage


class ModelCandidate(NamedTuple):
    """A registered model version and its holdout ROC AUC in a champion/challenger comparison."""

    version: int
    model: ChurnModel
    held_out_auc: float | None


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of model versions and a log of promotions to production.

    Versions are written atomically and are never modified or deleted. An interrupted run therefore
    leaves the production version intact, and rollback to any earlier version is possible.
    """

    spark: SparkSession
    path: str

    @property
    def in_service(self) -> int | None:
        """The most recently promoted version, if any."""
        promotions = self._promotions()
        return promotions[-1] if promotions else None

    def add(
        self,
        version: int,
        fit_model: Callable[[], ChurnModel],
        snapshot_day: date,
        holdout_df: DataFrame,
    ) -> None:
        """Fit and register a version with its holdout ROC AUC, unless it already exists."""

        def write_version(output_dir: str) -> None:
            model = fit_model()
            model.save(self.spark, output_dir)
            metadata = {
                "snapshot_day": str(snapshot_day),
                "held_out_auc": _auc(model, holdout_df),
            }
            storage.write_text(
                self.spark, f"{output_dir}/about.json", json.dumps(metadata)
            )

        storage.create_dir_if_absent(self.spark, self.folder(version), write_version)

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/versions/{version}"

    def load(self, version: int) -> ChurnModel:
        """Load a registered version, including its feature selection and encoding."""
        return ChurnModel.load(self.spark, self.folder(version))

    def about(self, version: int) -> dict:
        """Return a version's registration metadata: ``snapshot_day`` and ``held_out_auc``."""
        return json.loads(
            storage.read_text(self.spark, f"{self.folder(version)}/about.json")
        )

    def promote(self, version: int) -> None:
        """Promote a registered version to production."""
        if not ChurnModel.is_saved(self.spark, self.folder(version)):
            raise ValueError(f"there is no version {version} in {self.path}")
        if version != self.in_service:
            entry = f"{len(self._promotions()):06d}-version-{version}"
            storage.touch(self.spark, f"{self.path}/in_service/{entry}")

    def challenge(self, version: int, holdout_df: DataFrame) -> list[ModelCandidate]:
        """Evaluate a version against the preceding champion, and promote it if strictly better.

        Promotion is idempotent: repeating a successful challenge changes nothing.
        """
        prior_versions = [
            promoted for promoted in self._promotions() if promoted < version
        ]
        if not prior_versions:
            raise ValueError(f"no version before {version} has been in service")

        def evaluate_version(candidate_version: int) -> ModelCandidate:
            model = self.load(candidate_version)
            return ModelCandidate(candidate_version, model, _auc(model, holdout_df))

        champion, challenger = map_concurrently(
            self.spark, evaluate_version, [prior_versions[-1], version]
        )
        is_better = (challenger.held_out_auc or 0) > (champion.held_out_auc or 0)
        if is_better and champion.version == self.in_service:
            self.promote(version)
        return [champion, challenger]

    def _promotions(self) -> list[int]:
        entries = sorted(storage.list_dir(self.spark, f"{self.path}/in_service"))
        return [int(entry.rpartition("-")[2]) for entry in entries]


def _auc(model: ChurnModel, labelled_df: DataFrame) -> float | None:
    return roc_auc(model.score(labelled_df)).first().roc_auc
