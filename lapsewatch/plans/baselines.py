"""Evaluate simple churn scores and rules as baselines that a model must outperform."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.defaults import LABEL_COL, TRAIN_DATE, VALIDATION_DATE
from lapsewatch.functions.aggregates import (
    conditional_share,
    alias_expressions,
    sum_or_zero,
)
from lapsewatch.functions.temporal import inactivity_flags
from lapsewatch.models import metrics
from lapsewatch.models.baseline import fit_logistic_coefficients
from lapsewatch.operators import profiles
from lapsewatch.operators.point_in_time import AS_OF, label_subscribers
from lapsewatch.plans import _inputs
from lapsewatch.sources.tables import read_table, create_local_dataframe


def baseline_roc_auc(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute the exact ROC AUC of recency, unpaid share and complaint count."""
    score_names = ["recency", "unpaid_share", "complaint_count"]
    scores = _compute_baseline_scores(spark, data_dir, as_of).unpivot(
        LABEL_COL, score_names, "score_name", "score"
    )
    return (
        create_local_dataframe(spark, zip(score_names), "score_name string")
        .join(metrics.roc_auc(scores, "score", ["score_name"]), "score_name", "left")
        .fillna(0, subset=["churners", "stayers"])
    )


def rule_hard_label_auc(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Evaluate the three inactivity flags as binary churn predictions."""
    rules = {0: "inactive_now", 6: "inactive_6m", 12: "inactive_12m"}
    return metrics.compare_rules(
        _load_labelled_subscribers(spark, data_dir, as_of), "months_back", rules
    )


def recency_roc_curve(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute the full ROC and precision curve of recency, for choosing a decision threshold."""
    return metrics.roc_curve(
        _load_labelled_subscribers(spark, data_dir, as_of), "recency"
    )


def churn_lift_deciles(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute lift by recency decile, showing how many churners a campaign would reach in each."""
    return metrics.lift_deciles(
        _load_labelled_subscribers(spark, data_dir, as_of), "recency"
    )


def approx_roc_auc_by_region(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Estimate ROC AUC per region, using negated historical spend as the churn score."""
    measures = {"thrift": f"-{sum_or_zero('total_price')}"}
    customers = label_subscribers(
        _inputs.subscriptions(spark, data_dir), [as_of], measures
    )
    with_addresses = profiles.with_address(
        customers, read_table(spark, data_dir, "customers")
    )
    return metrics.approx_roc_auc(with_addresses, "thrift", ["region"])


def churn_logistic_baseline(
    spark: SparkSession, data_dir: str, train_day: date = TRAIN_DATE
) -> DataFrame:
    """Fit a four-feature logistic churn model to convergence and return its coefficients."""
    features = {
        "inactive_now": "inactive_now",
        "paid_share": "paid_share",
        "log_subscriptions": "log1p(subscription_count)",
        "log_complaints": "log1p(complaint_count)",
    }
    customers = _compute_baseline_scores(spark, data_dir, train_day)
    return fit_logistic_coefficients(
        customers.select(*alias_expressions(features), LABEL_COL), list(features)
    )


def _load_labelled_subscribers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Load labelled subscribers. ``recency`` is days since ``last_end``, negative while active."""
    measures = profiles.get_subscription_features(
        "last_end", "paid_share", "subscription_count"
    )
    measures["unpaid_share"] = conditional_share(profiles.IS_UNPAID, "subscription_id")
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return (
        label_subscribers(subscriptions, [as_of], measures)
        .withColumn("recency", F.datediff(AS_OF, "last_end"))
        .withColumns(inactivity_flags(F.col("last_end"), F.col(AS_OF)))
    )


def _compute_baseline_scores(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    complaints = read_table(spark, data_dir, "complaints")
    return profiles.with_complaint_count(
        _load_labelled_subscribers(spark, data_dir, as_of), complaints, as_of
    )
