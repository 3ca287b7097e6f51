"""Build and backfill a history of compact labelled snapshots, partitioned by date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.concurrency import repartition_by_row_count
from lapsewatch.defaults import CUSTOMER_ID_COL, HORIZON_MONTHS, LABEL_COL
from lapsewatch.functions.aggregates import alias_expressions
from lapsewatch.functions.temporal import inactive_on
from lapsewatch.operators.point_in_time import (
    AS_OF,
    filter_as_of,
    explode_as_of_dates,
    drop_null_customers,
)
from lapsewatch.operators.profiles import get_subscription_features
from lapsewatch.sources import storage

HISTORY_SCHEMA = """
    customer_id bigint, subscription_count bigint, paid_count bigint, price_total decimal(28,2),
    last_end date, inactive_now int, complaint_count bigint, churned int, as_of date
"""

# Target rows per write task, assuming every subscription belongs to a different customer.
HISTORY_ROWS_PER_TASK = 4_000_000


def snapshot_history(
    subscriptions: DataFrame,
    complaints: DataFrame,
    days: Sequence[date],
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return one row per snapshot date and customer who had subscribed by that date.

    Each fact is aggregated once, under the first snapshot date that includes it. Per-customer
    running totals are then exploded to the dates on which they apply, after the last shuffle.
    """

    def first_snapshot_date(time_col: str) -> Column:
        fact_date = F.col(time_col).cast("date")
        return F.coalesce(
            *[F.when(fact_date <= day, F.lit(day)) for day in sorted(days)]
        )

    subscription_facts = subscriptions.withColumn(
        "first_seen", first_snapshot_date("start_date")
    )
    complaint_facts = filter_as_of(complaints, "complaint_date", max(days)).select(
        CUSTOMER_ID_COL,
        "complaint_id",
        first_snapshot_date("complaint_date").alias("first_seen"),
    )
    feature_aggs = get_subscription_features(
        "subscription_count", "paid_count", "price_total", "last_end"
    )
    subtotals = (
        drop_null_customers(
            subscription_facts.unionByName(complaint_facts, allowMissingColumns=True)
        )
        .groupBy(CUSTOMER_ID_COL, "first_seen")
        .agg(
            *alias_expressions(feature_aggs),
            F.count("complaint_id").alias("complaint_count"),
        )
    )
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy(
        F.asc_nulls_last("first_seen")
    )
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = ("subscription_count", "paid_count", "price_total", "complaint_count")
    window_exprs = {
        name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
        for name in sum_cols
    } | {
        "last_end": F.max("last_end").over(cumulative_window),
        "final_end": F.max("last_end").over(unbounded_window),
        "next_seen": F.lead("first_seen").over(customer_window),
    }
    running_totals = (
        repartition_by_row_count(
            subtotals,
            CUSTOMER_ID_COL,
            subscriptions.count() * len(days),
            HISTORY_ROWS_PER_TASK,
        )
        .select(CUSTOMER_ID_COL, "first_seen", *alias_expressions(window_exprs))
        .where(F.col("subscription_count") > 0)
    )
    return (
        explode_as_of_dates(running_totals, days)
        .where(f"first_seen <= {AS_OF} AND (next_seen IS NULL OR next_seen > {AS_OF})")
        .select(
            AS_OF,
            CUSTOMER_ID_COL,
            "subscription_count",
            "paid_count",
            F.col("price_total").cast("decimal(28,2)"),
            "last_end",
            inactive_on(F.col("last_end"), F.col(AS_OF)).alias("inactive_now"),
            "complaint_count",
            inactive_on(F.col("final_end"), F.add_months(AS_OF, horizon_months)).alias(
                LABEL_COL
            ),
        )
    )


def backfill_history(
    subscriptions: DataFrame,
    complaints: DataFrame,
    days: Sequence[date],
    path: str,
    days_per_batch: int = 12,
) -> DataFrame:
    """Write the missing date partitions and return the stored rows for all ``days``.

    A partition is complete once it has a completion marker; partitions without one are rewritten.
    Each batch scans the facts once; smaller batches mean less reprocessing after an interruption.
    """
    spark = subscriptions.sparkSession
    partition_paths = {day: f"{path}/{AS_OF}={day}" for day in sorted(days)}
    pending_days = [
        day
        for day, partition_path in partition_paths.items()
        if not storage.is_finished(spark, partition_path)
    ]
    for offset in range(0, len(pending_days), days_per_batch):
        batch = pending_days[offset : offset + days_per_batch]
        storage.overwrite_partitions(
            snapshot_history(subscriptions, complaints, batch), path, AS_OF
        )
        for day in batch:
            storage.mark_finished(spark, partition_paths[day])
    history = (
        spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col(AS_OF).isin(*days))
    )
    return history.select(AS_OF, *history.drop(AS_OF).columns)
