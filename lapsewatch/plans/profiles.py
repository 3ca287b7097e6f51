"""Jobs that profile each customer's subscriptions, deliveries and complaints."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import events, intervals, profiles
from lapsewatch.operators.cleaning import clean_deliveries
from lapsewatch.plans import _inputs
from lapsewatch.sources.tables import read_table, read_tables


def subscription_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's full subscription history into 22 features."""
    return profiles.build_subscription_profile(_inputs.subscriptions(spark, data_dir))


def complaint_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's complaints into 28 features."""
    return profiles.build_complaint_profile(_inputs.complaints(spark, data_dir))


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries per customer by joining through subscriptions."""
    deliveries = clean_deliveries(read_table(spark, data_dir, "deliveries"))
    return profiles.build_delivery_profile(
        deliveries, read_table(spark, data_dir, "subscriptions")
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's overlapping and adjacent subscriptions into continuous periods."""
    return intervals.build_coverage_periods(
        read_table(spark, data_dir, "subscriptions")
    )


def complaint_subscription_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each complaint to the subscription that was active on the complaint date."""
    tables = read_tables(spark, data_dir, ("complaints", "subscriptions"))
    return intervals.match_complaints_to_subscriptions(**tables)


def rolling_complaint_counts(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Return each complaint with its customer's rolling count and time since the previous one."""
    return events.compute_rolling_counts(
        read_table(spark, data_dir, "complaints"), days
    )
