"""Replay historical data through the streaming jobs. Rerun with the same ``output`` to resume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import map_concurrently
from lapsewatch.defaults import (
    CUSTOMER_ID_COL,
    EXTRACT_DATE,
    LABEL_COL,
    PROBABILITY_COL,
    TRAIN_DATE,
    VALIDATION_DATE,
)
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.operators.snapshots import build_account_features, snapshot
from lapsewatch.plans import _inputs
from lapsewatch.sources.storage import create_dir_if_absent, new_scratch_path
from lapsewatch.sources.tables import read_table
from lapsewatch.streaming import complaints, customers, disputes
from lapsewatch.streaming.feeds import replay_table


def stream_clean_complaints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean incoming complaints and append each exactly once to the output table."""
    output_dir = output or new_scratch_path(spark, "clean-complaints")
    feed = replay_table(spark, data_dir, "complaints", output_dir)
    cleaned = complaints.build_clean_complaints_job(feed, output_dir).catch_up()
    return cleaned.drop(
        "product_name", "feedback_type_id", "feedback_desc", "loaded_on"
    )


def stream_complaint_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each customer's 28 complaint features as complaints arrive."""
    output_dir = output or new_scratch_path(spark, "complaint-profiles")
    feed = replay_table(spark, data_dir, "complaints", output_dir)
    return customers.complaint_profiles(feed, output_dir).catch_up()


def stream_subscription_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Update each customer's latest end date and inactivity flags as subscriptions arrive."""
    output_dir = output or new_scratch_path(spark, "subscription-status")
    feed = replay_table(spark, data_dir, "subscriptions", output_dir)
    return customers.subscription_status(feed, today, output_dir).catch_up()


def stream_daily_complaints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming complaints by region and event date."""
    output_dir = output or new_scratch_path(spark, "daily-complaints")
    feed = replay_table(spark, data_dir, "complaints", output_dir)
    customer_regions = read_table(spark, data_dir, "customers")
    return complaints.build_daily_counts_job(
        feed, customer_regions, output_dir
    ).catch_up()


def stream_complaint_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect bursts of complaints from one customer, as an early warning of churn."""
    output_dir = output or new_scratch_path(spark, "complaint-bursts")
    feed = replay_table(spark, data_dir, "complaints", output_dir)
    return complaints.complaint_bursts(feed, output_dir).catch_up()


def stream_disputed_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the delivery and complaint streams to find deliveries followed by a complaint."""
    output_dir = output or new_scratch_path(spark, "disputed-deliveries")
    table_names = ("deliveries", "complaints")
    feeds = map_concurrently(
        spark, lambda name: replay_table(spark, data_dir, name, output_dir), table_names
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return disputes.disputed_deliveries(*feeds, subscriptions, output_dir).catch_up()


def stream_churn_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_day: date = TRAIN_DATE,
    as_of: date = VALIDATION_DATE,
) -> DataFrame:
    """Rescore customers with a saved random forest as their complaints arrive.

    The first run trains the model. Each streaming score is returned alongside the same model's
    batch score on the ``as_of`` snapshot; the two should be equal.
    """
    output_dir = output or new_scratch_path(spark, "streamed-scores")

    def train_and_save(path: str) -> None:
        _inputs.build_experiment(spark, data_dir, train=train_day).fit().save(
            spark, path
        )

    create_dir_if_absent(spark, f"{output_dir}/model", train_and_save)
    model = ChurnModel.load(spark, f"{output_dir}/model")
    tables = _inputs.load_customer_tables(spark, data_dir)
    account_features = build_account_features(
        tables.customers, tables.subscriptions, as_of
    )
    feed = replay_table(spark, data_dir, "complaints", output_dir)
    stream_scores = customers.build_churn_scoring_job(
        feed, account_features, model, as_of, output_dir
    ).catch_up()
    batch_scores = model.score(snapshot(tables, as_of)).selectExpr(
        CUSTOMER_ID_COL, LABEL_COL, f"{PROBABILITY_COL} AS batch_probability"
    )
    joined = stream_scores.join(batch_scores, CUSTOMER_ID_COL, "left")
    return joined.select(
        CUSTOMER_ID_COL,
        "complaint_count",
        LABEL_COL,
        PROBABILITY_COL,
        "batch_probability",
    )
