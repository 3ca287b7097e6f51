"""Measure feature distribution drift between two snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.aggregates import conditional_counts, alias_expressions
from lapsewatch.operators.ordering import SLICE_COLUMN, sum_before, with_slice_ids
from lapsewatch.operators.snapshots import SPLIT_COLUMN
from lapsewatch.sources.tables import create_local_dataframe

# Means of identical values can differ by floating-point error, which must not count as drift.
DECIMALS = 6


def feature_drift(splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean in the ``train`` and ``validation`` splits, and its ``max_gap``.

    ``max_gap`` is the exact Kolmogorov-Smirnov statistic: the largest absolute difference between
    the splits' empirical CDFs. The minimum and maximum differences are computed within each value
    range, then offset by the cumulative difference of the preceding ranges. Scans ``splits`` twice.
    """
    summary_aggs = alias_expressions(
        {"_rows": "count(*)"} | {name: f"avg(double({name}))" for name in features}
    )
    by_split = {
        row[SPLIT_COLUMN]: row.asDict()
        for row in splits.groupBy(SPLIT_COLUMN).agg(*summary_aggs).collect()
    }
    train_stats = by_split.get("train", {})
    validation_stats = by_split.get("validation", {})
    means = create_local_dataframe(
        splits.sparkSession,
        [
            (i, name, train_stats.get(name), validation_stats.get(name))
            for i, name in enumerate(features)
        ],
        "feature_no int, feature string, train_mean double, validation_mean double",
    )

    def cdf_diff_sql(over_clause: str = "") -> str:
        return f"""try_divide(sum(earlier) {over_clause}, {train_stats.get("_rows", 0)})
                   - try_divide(sum(later) {over_clause}, {validation_stats.get("_rows", 0)})"""

    slice_window = Window.partitionBy("feature_no").orderBy(SLICE_COLUMN)
    ks_sql = "max(greatest(abs(shift + highest), abs(shift + lowest)))"
    ks_stats = (
        with_slice_ids(_value_counts(splits, features), ["feature_no"], ["value"])
        .withColumn(
            "gap",
            F.expr(
                cdf_diff_sql(
                    f"OVER (PARTITION BY feature_no, {SLICE_COLUMN} ORDER BY value)"
                )
            ),
        )
        .groupBy("feature_no", SLICE_COLUMN)
        .agg(
            *alias_expressions(
                {"highest": "max(gap)", "lowest": "min(gap)", "closing": cdf_diff_sql()}
            )
        )
        .withColumn("shift", sum_before(F.col("closing"), slice_window))
        .groupBy("feature_no")
        .agg(*alias_expressions({"max_gap": f"IF({ks_sql} > 1, 1, {ks_sql})"}))
    )
    return means.join(ks_stats, "feature_no", "left").drop("feature_no")


def _value_counts(splits: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each feature value in the train (``earlier``) and validation (``later``) splits."""
    dtypes = dict(splits.dtypes)
    values_sql = ", ".join(
        f"round({name}, {DECIMALS})" if dtypes[name] == "double" else f"double({name})"
        for name in features
    )
    return (
        splits.selectExpr(
            f"{SPLIT_COLUMN} = 'train' AS is_train",
            f"array({values_sql}) AS all_values",
        )
        .selectExpr("is_train", "posexplode_outer(all_values) AS (feature_no, value)")
        .groupBy("feature_no", "value")
        .agg(
            *alias_expressions(
                conditional_counts(earlier="is_train", later="NOT is_train")
            )
        )
    )
