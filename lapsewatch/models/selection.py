"""Feature selection that drops features correlated with an earlier one."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapsewatch.sources.tables import create_local_dataframe

CORRELATION_THRESHOLD = 0.3

# As in Spark ML, a column with variance at or below this value is treated as constant.
_VARIANCE_EPSILON = 1e-12

SCREENING_SCHEMA = (
    "feature string, feature_no int, kept boolean, dropped_by string, r double"
)


class ScreeningResult(NamedTuple):
    """Whether a feature is kept and, if dropped, the earliest feature it correlates with."""

    feature: str
    feature_no: int
    kept: bool
    dropped_by: str | None = None
    r: float | None = None


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Pearson correlation matrix of columns that contain no nulls.

    Correlations are NaN for a constant column or fewer than two rows. Rows are aggregated on the
    executors and only the matrix is collected. Subtracting the first row's values leaves r
    unchanged and makes a constant column exactly zero, avoiding floating-point error.
    """
    numeric_df = df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in columns])
    first_rows = numeric_df.head(2)
    if len(first_rows) < 2:
        return np.full((len(columns), len(columns)), np.nan)
    shifted_exprs = [
        f"`{name}` - ({first_rows[0][name]!r}D) AS `{name}`" for name in columns
    ]
    covariances = _covariances(numeric_df.selectExpr(*shifted_exprs))
    variances = covariances.diagonal()
    stddevs = np.where(variances > _VARIANCE_EPSILON, np.sqrt(variances), np.nan)
    matrix = covariances / np.outer(stddevs, stddevs)
    np.fill_diagonal(matrix, 1)
    return matrix.clip(-1, 1)


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return Pearson's ``r`` for each pair of distinct columns, or null where it is undefined."""
    names = sorted(columns)
    matrix = correlation_matrix(df, names)
    pairs = [
        (names[a], names[b], None if np.isnan(matrix[a, b]) else float(matrix[a, b]))
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_local_dataframe(
        df.sparkSession, pairs, "feature_a string, feature_b string, r double"
    )


def screen_features(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> list[ScreeningResult]:
    """Mark a feature as dropped if its correlation with any earlier one reaches the threshold.

    Earlier features count even if they were dropped. Negative correlations count only if
    ``absolute`` is set. A constant feature is kept and never causes another to be dropped.
    """
    matrix = correlation_matrix(df, features)
    is_correlated = np.tril((np.abs(matrix) if absolute else matrix) >= threshold, k=-1)

    def screen_feature(index: int) -> ScreeningResult:
        if not is_correlated[index].any():
            return ScreeningResult(features[index], index + 1, kept=True)
        correlated_index = is_correlated[index].argmax()
        r = float(matrix[index, correlated_index])
        return ScreeningResult(
            features[index], index + 1, False, features[correlated_index], r
        )

    return [screen_feature(index) for index in range(len(features))]


def prune_features(df: DataFrame, results: Sequence[ScreeningResult]) -> DataFrame:
    """Drop the features rejected by screening, keeping keys, categorical columns and the label."""
    return df.drop(*[result.feature for result in results if not result.kept])


def _covariances(df: DataFrame) -> np.ndarray:
    """Compute the sample covariance matrix of double columns in a single pass.

    Each batch is reduced to its count, means and co-moments (summed products of deviations).
    Merging these never subtracts one large sum from another, avoiding catastrophic cancellation.
    """
    num_cols = len(df.columns)
    zero_value = (0, np.zeros(num_cols), np.zeros(num_cols * num_cols))

    # Defined locally so that executors do not need this package installed.
    def compute_moments(batch: pa.RecordBatch) -> tuple:
        values = np.array([column.to_numpy() for column in batch.columns])
        means = values.mean(axis=1)
        values -= means[:, None]
        return len(batch), means, (values @ values.T).ravel()

    def merge_moments(left: tuple, right: tuple) -> tuple:
        (count, means, comoments), (right_count, right_means, right_comoments) = (
            left,
            right,
        )
        delta = np.subtract(right_means, means)
        weight = right_count / max(count + right_count, 1)
        correction = np.outer(delta, delta).ravel() * (count * weight)
        return (
            count + right_count,
            delta * weight + means,
            correction + comoments + right_comoments,
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, means, comoments = reduce(
            merge_moments, map(compute_moments, filter(len, batches)), zero_value
        )
        yield pa.record_batch(
            {"rows": [count], "means": [means], "products": [comoments]}
        )

    partial_aggs = df.mapInArrow(
        aggregate_partition, "rows long, means array<double>, products array<double>"
    )
    count, _, comoments = partial_aggs.rdd.treeAggregate(
        zero_value, merge_moments, merge_moments
    )
    return comoments.reshape(num_cols, num_cols) / (count - 1)
