"""Jobs that build customer snapshots and churn labels for model training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.defaults import EXTRACT_DATE, TRAIN_DATE, VALIDATION_DATE
from lapsewatch.functions.temporal import add_months
from lapsewatch.operators import snapshots
from lapsewatch.operators.backfill import backfill_history
from lapsewatch.operators.point_in_time import AS_OF, label_subscribers
from lapsewatch.operators.revisions import build_bitemporal_snapshots
from lapsewatch.plans import _inputs
from lapsewatch.sources.storage import (
    new_scratch_path,
    overwrite_partitions,
    write_table,
)
from lapsewatch.sources.tables import read_table, read_tables


def customer_base_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = EXTRACT_DATE,
) -> DataFrame:
    """Write the wide table of all customers, with features and flags over their full history."""
    table = snapshots.build_customer_base_table(
        _inputs.load_customer_tables(spark, data_dir), today
    )
    return write_table(table, output or new_scratch_path(spark, "base-table"))


def train_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = TRAIN_DATE,
    bounded: bool = False,
) -> DataFrame:
    """Write the training snapshot: point-in-time features labelled with churn six months later."""
    table = snapshots.snapshot(
        _inputs.load_customer_tables(spark, data_dir), as_of, bounded
    )
    return write_table(table, output or new_scratch_path(spark, "snapshot"))


def validation_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = VALIDATION_DATE,
    bounded: bool = False,
) -> DataFrame:
    """Write the validation snapshot, built like the training snapshot but for a later date."""
    return train_snapshot(spark, data_dir, output, as_of, bounded)


def churn_labels(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Label churn six months after each date, with and without look-ahead to later reactivations."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return label_subscribers(subscriptions, [train_day, validation_day])


def out_of_time_split_counts(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Report size, overlap and class balance of the training and out-of-time validation sets."""
    return snapshots.compute_split_counts(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "complaints"),
        {"train": train_day, "validation": validation_day},
    )


def snapshot_late_arrivals(
    spark: SparkSession,
    data_dir: str,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Measure leakage in each snapshot by counting rows loaded after the snapshot date."""
    return snapshots.count_late_arrivals(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "complaints"),
        {"train": train_day, "validation": validation_day},
    )


def snapshot_as_then_known(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_day: date = TRAIN_DATE,
    validation_day: date = VALIDATION_DATE,
) -> DataFrame:
    """Write both labelled snapshots, partitioned by date, using only data known on each date."""
    table_names = ("customers", "subscriptions", "subscription_revisions", "complaints")
    snapshot_dates = [train_day, validation_day]
    table = build_bitemporal_snapshots(
        read_tables(spark, data_dir, table_names), snapshot_dates
    )
    stored_snapshots = overwrite_partitions(
        table, output or new_scratch_path(spark, "known-snapshots"), AS_OF
    )
    return stored_snapshots.where(F.col(AS_OF).isin(snapshot_dates))


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    last_day: date = VALIDATION_DATE,
    months: int = 12,
) -> DataFrame:
    """Backfill labelled monthly snapshots up to ``last_day``. Reruns skip completed snapshots."""
    return backfill_history(
        _inputs.subscriptions(spark, data_dir),
        read_table(spark, data_dir, "complaints"),
        [add_months(last_day, -offset) for offset in range(months)],
        output or new_scratch_path(spark, "snapshot-history"),
    )
