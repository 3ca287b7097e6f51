"""Change data capture (CDC) jobs that apply post-extract updates to stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, EXTRACT_DATE
from lapsewatch.functions.temporal import inactive_on
from lapsewatch.operators import changes
from lapsewatch.operators.cleaning import clean_subscriptions
from lapsewatch.plans import _inputs
from lapsewatch.sources.storage import new_scratch_path, write_table
from lapsewatch.sources.tables import read_table


def upsert_subscriptions(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert changes into the stored subscriptions table. Reruns apply only new changes."""
    table = changes.CurrentSubscriptions(
        spark, output or new_scratch_path(spark, "subscriptions")
    )
    table.initialize(read_table(spark, data_dir, "subscriptions"))
    table.catch_up(read_table(spark, data_dir, "subscription_updates"), batches)
    return clean_subscriptions(table.read()).select(
        "subscription_id",
        CUSTOMER_ID_COL,
        "start_date",
        "end_date",
        "payment_status",
        "total_price",
        "total_credit",
        "updated_at",
    )


def refresh_subscription_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Incrementally refresh stored profiles, recomputing only customers affected by changes."""
    features = (
        "subscription_count",
        "paid_count",
        "price_total",
        "first_start",
        "last_end",
    )
    profiles = changes.StoredProfiles(
        spark, output or new_scratch_path(spark, "profiles"), *features
    )
    subscriptions = read_table(spark, data_dir, "subscriptions")
    profiles.initialize(subscriptions)
    profiles.refresh(subscriptions, read_table(spark, data_dir, "subscription_updates"))
    return profiles.read().withColumn(
        "inactive_now", inactive_on(F.col("last_end"), F.lit(today))
    )


def subscription_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each subscription with its validity interval (SCD Type 2)."""
    updates = clean_subscriptions(read_table(spark, data_dir, "subscription_updates"))
    tracked_columns = (CUSTOMER_ID_COL, "end_date", "payment_status", "total_credit")
    history = changes.version_history(
        _inputs.subscriptions(spark, data_dir), updates, *tracked_columns
    )
    return write_table(
        history, output or new_scratch_path(spark, "subscription-history")
    )
