"""Evaluation metrics for churn scores and binary predictions.

Every metric expects a 0/1 ``churned`` column. Rows with a null score are excluded, and tied scores
are treated as a single threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.defaults import (
    CUSTOMER_ID_COL,
    LABEL_COL,
    PREDICTION_COL,
    PROBABILITY_COL,
)
from lapsewatch.functions.aggregates import (
    conditional_counts,
    alias_expressions,
    sum_or_zero,
    sums,
)
from lapsewatch.operators import ordering
from lapsewatch.operators.sketches import approx_quantiles_expr

_CLASS_COUNTS = conditional_counts(
    churners=f"{LABEL_COL} = 1", stayers=f"{LABEL_COL} = 0"
)
_AUC_EXPR = "try_divide(sum(won_pairs), double(sum(churners)) * sum(stayers))"


def roc_auc(
    scored_df: DataFrame, score_col: str = PROBABILITY_COL, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``churners``, ``stayers`` and exact ``roc_auc`` (null if a class is absent) per group.

    AUC is the fraction of churner-stayer pairs in which the churner scores higher, with ties
    counting half. Pairs are counted without a cross join: first within score ranges, then between
    them.
    """
    sliced = ordering.with_slice_ids(
        _score_counts(scored_df, score_col, by), by, [score_col]
    )
    score_window = Window.partitionBy(*by, ordering.SLICE_COLUMN).orderBy(score_col)
    slice_window = Window.partitionBy(*by).orderBy(ordering.SLICE_COLUMN)
    cross_slice_pairs = F.expr("double(churners)") * ordering.sum_before(
        F.col("stayers"), slice_window
    )
    return (
        sliced.withColumn("won_pairs", _concordant_pairs(score_window))
        .groupBy(*by, ordering.SLICE_COLUMN)
        .agg(*sums("won_pairs", *_CLASS_COUNTS))
        .withColumn("won_pairs", F.col("won_pairs") + cross_slice_pairs)
        .groupBy(*by)
        .agg(
            *alias_expressions(
                {name: sum_or_zero(name) for name in _CLASS_COUNTS}
                | {"roc_auc": _AUC_EXPR}
            )
        )
    )


def approx_roc_auc(
    scored_df: DataFrame, score_col: str, by: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Return exact ``churners`` and ``stayers`` counts and an ``auc_estimate`` per group.

    To avoid sorting the input, each class is represented by evenly spaced quantiles from a sketch.
    The AUC error is at most ``1 / num_quantiles`` plus twice the sketch's rank error.
    """
    quantile_levels = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    quantile_exprs = [
        f"{approx_quantiles_expr(score_col, quantile_levels)} FILTER (WHERE {LABEL_COL} = {label})"
        for label in (1, 0)
    ]
    class_sizes = F.struct(*alias_expressions(_CLASS_COUNTS)).alias("sizes")
    quantile_counts = conditional_counts(
        churners=f"place < {num_quantiles}", stayers=f"place >= {num_quantiles}"
    )
    return (
        scored_df.where(F.isnotnull(score_col))
        .groupBy(*by)
        .agg(class_sizes, *alias_expressions({"points": " || ".join(quantile_exprs)}))
        .selectExpr(*by, "sizes", "posexplode_outer(points) AS (place, at)")
        .groupBy(*by, "sizes", "at")
        .agg(*alias_expressions(quantile_counts))
        .withColumn(
            "won_pairs", _concordant_pairs(Window.partitionBy(*by).orderBy("at"))
        )
        .groupBy(*by, "sizes")
        .agg(*alias_expressions({"auc_estimate": _AUC_EXPR}))
        .select(*by, "sizes.*", "auc_estimate")
    )


def confusion_metrics(prediction_col: str = PREDICTION_COL) -> dict[str, str]:
    """Return aggregate expressions for the confusion matrix, ``hard_label_auc`` and ``accuracy``.

    The ROC curve of a 0/1 prediction has a single operating point, so its AUC is the mean of
    sensitivity and specificity.
    """
    counts = conditional_counts(
        true_positives=f"{LABEL_COL} = 1 AND {prediction_col} = 1",
        false_negatives=f"{LABEL_COL} = 1 AND {prediction_col} = 0",
        false_positives=f"{LABEL_COL} = 0 AND {prediction_col} = 1",
        true_negatives=f"{LABEL_COL} = 0 AND {prediction_col} = 0",
    )
    sensitivity = f"try_divide({counts['true_positives']}, {_CLASS_COUNTS['churners']})"
    specificity = f"try_divide({counts['true_negatives']}, {_CLASS_COUNTS['stayers']})"
    return counts | {
        "hard_label_auc": f"({sensitivity} + {specificity}) / 2",
        "accuracy": f"avg(int({LABEL_COL} = {prediction_col}))",
    }


def compare_rules(
    labelled_df: DataFrame, key_col: str, rules: Mapping[object, str]
) -> DataFrame:
    """Compute :func:`confusion_metrics` for several 0/1 columns in one pass, one row per rule."""
    rule_structs = [
        F.struct(
            F.lit(rule_id).alias(key_col), *alias_expressions(confusion_metrics(column))
        )
        for rule_id, column in rules.items()
    ]
    return labelled_df.agg(F.array(*rule_structs).alias("rules")).select(
        F.inline("rules")
    )


def evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Return a single row with the model's ROC AUC and confusion metrics."""
    confusion_df = scored_df.agg(*alias_expressions(confusion_metrics()))
    metrics_df = roc_auc(scored_df).unionByName(confusion_df, allowMissingColumns=True)
    return metrics_df.agg(
        *alias_expressions({name: f"max({name})" for name in metrics_df.columns})
    )


def roc_curve(scored_df: DataFrame, score_col: str = PROBABILITY_COL) -> DataFrame:
    """Return ROC points and precision, using each distinct score as an inclusive threshold."""
    churners = F.col("churners")
    stayers = F.col("stayers")
    window_aggs = {
        "true_positives": ordering.running_sum(churners),
        "false_positives": ordering.running_sum(stayers),
        "all_churners": ordering.group_sum(churners),
        "all_stayers": ordering.group_sum(stayers),
    }
    counts = _score_counts(scored_df, score_col, ())
    return ordering.apply_sliced_window(
        counts, (), [F.desc(score_col)], window_aggs
    ).selectExpr(
        f"{score_col} AS threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, all_churners) AS true_positive_rate",
        "try_divide(false_positives, all_stayers) AS false_positive_rate",
        "true_positives / (true_positives + false_positives) AS hit_rate",
    )


def lift_deciles(scored_df: DataFrame, score_col: str = PROBABILITY_COL) -> DataFrame:
    """Return churn counts, lift and cumulative gain per decile, by descending score, then id."""
    window_aggs = {
        "place": ordering.running_sum(F.lit(1)),
        "all_customers": ordering.group_sum(F.lit(1)),
        "captured": ordering.running_sum(F.col(LABEL_COL)),
        "all_churners": ordering.group_sum(F.col(LABEL_COL)),
    }
    decile_aggs = {
        "customer_count": "count(*)",
        "churned_count": f"sum({LABEL_COL})",
        "lift": f"try_divide(avg({LABEL_COL}), max(all_churners / all_customers))",
        "captured_share": "try_divide(max(captured), max(all_churners))",
    }
    customers = scored_df.where(F.isnotnull(score_col)).select(
        CUSTOMER_ID_COL, score_col, LABEL_COL
    )
    return (
        ordering.apply_sliced_window(
            customers, (), [F.desc(score_col), CUSTOMER_ID_COL], window_aggs
        )
        .groupBy(F.expr("int(10 * (place - 1) DIV all_customers) + 1 AS decile"))
        .agg(*alias_expressions(decile_aggs))
    )


def _score_counts(scored_df: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    return (
        scored_df.where(F.isnotnull(score_col))
        .groupBy(*by, score_col)
        .agg(*alias_expressions(_CLASS_COUNTS))
    )


def _concordant_pairs(ascending_window: WindowSpec) -> Column:
    stayers = F.col("stayers")
    return F.col("churners") * (
        ordering.sum_before(stayers, ascending_window) + stayers / 2
    )
