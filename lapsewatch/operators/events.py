"""Complaint event analysis: rolling counts, burst detection and disputed deliveries.

Data is partitioned by customer and time slot to spread high-volume accounts across many tasks.
Individual complaints are never joined pairwise to each other or to deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL
from lapsewatch.functions.aggregates import alias_expressions
from lapsewatch.functions.temporal import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    time_slot,
)
from lapsewatch.operators.intervals import merge_intervals
from lapsewatch.operators.point_in_time import drop_null_customers
from lapsewatch.sources.tables import union_all

SLOT = "slot"

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def select_valid_complaints(complaints: DataFrame) -> DataFrame:
    """Select complaint ID, customer ID and timestamp, dropping null customers and timestamps."""
    valid_df = drop_null_customers(complaints).where("complaint_date IS NOT NULL")
    return valid_df.select("complaint_id", CUSTOMER_ID_COL, "complaint_date")


def compute_rolling_counts(complaints: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the customer's rolling count and days since the previous one to each distinct complaint.

    The count is a running sum partitioned by customer and day. It starts from the total of the
    preceding days, adds each timestamp's complaints, and subtracts them after ``window_days``.
    The carry-over row holds the timestamp of the last complaint before that day.
    """
    events = select_valid_complaints(complaints).distinct()
    timestamp_counts = (
        events.groupBy(CUSTOMER_ID_COL, "complaint_date")
        .agg(F.count("*").alias("made"))
        .withColumn("day", F.expr("unix_date(date(complaint_date))"))
        .withColumn("at", epoch_micros(F.col("complaint_date")))
    )
    deltas = timestamp_counts.selectExpr(
        CUSTOMER_ID_COL,
        f"""stack(2, day, at, made, complaint_date,
                     day + {window_days}, at + {window_days * _MICROS_PER_DAY}, -made, NULL)
            AS (day, at, step, complaint_date)""",
    )
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("day")
    carryover_exprs = {
        "at": F.lag("latest").over(customer_window),
        "step": F.coalesce(
            F.sum("total").over(customer_window.rangeBetween(-window_days, -1)),
            F.lit(0),
        ),
    }
    carryover_counts = (
        timestamp_counts.groupBy(CUSTOMER_ID_COL, "day")
        .agg(*alias_expressions({"total": "sum(made)", "latest": "max(at)"}))
        .select(CUSTOMER_ID_COL, "day", *alias_expressions(carryover_exprs))
        .where("at IS NOT NULL")
    )
    cumulative_window = Window.partitionBy(CUSTOMER_ID_COL, "day").orderBy("at")
    preceding_window = cumulative_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_micros = F.expr("max(CASE WHEN step >= 0 THEN at END)").over(
        preceding_window
    )
    metric_exprs = {
        f"count_{window_days}d": F.sum("step").over(cumulative_window),
        "days_since_previous": (F.col("at") - previous_micros) / _MICROS_PER_DAY,
    }
    join_keys = [CUSTOMER_ID_COL, "complaint_date"]
    metrics = union_all([deltas, carryover_counts]).select(
        *join_keys, *alias_expressions(metric_exprs)
    )
    return events.join(metrics, join_keys).select(*events.columns, *metric_exprs)


def aggregate_complaints_by_slot(complaints: DataFrame, slot_hours: int) -> DataFrame:
    """Return the complaint count and ``first`` and ``last`` times per customer and time slot."""
    slot_aggs = {
        "first": "min(complaint_date)",
        "last": "max(complaint_date)",
        "complaint_count": "count(*)",
    }
    slot = time_slot(F.col("complaint_date"), slot_hours).alias(SLOT)
    return (
        select_valid_complaints(complaints)
        .groupBy(CUSTOMER_ID_COL, slot)
        .agg(*alias_expressions(slot_aggs))
    )


def detect_bursts(
    slots: DataFrame, max_gap_hours: int, min_complaints: int
) -> DataFrame:
    """Find bursts of at least ``min_complaints`` complaints with no gap over ``max_gap_hours``.

    ``slots`` must come from :func:`aggregate_complaints_by_slot` with the same number of hours.
    Complaints within a slot then always belong to the same burst, so whole slots can be merged.
    """
    return (
        merge_intervals(slots, _hours_interval(max_gap_hours), "complaint_count")
        .where(F.col("complaint_count") >= min_complaints)
        .selectExpr(
            CUSTOMER_ID_COL,
            "first AS burst_start",
            "last AS burst_end",
            "complaint_count",
        )
    )


def disputed_deliveries(
    deliveries: DataFrame, slots: DataFrame, window_hours: int
) -> DataFrame:
    """Return deliveries whose customer complained at delivery or up to ``window_hours`` later.

    ``slots`` must come from :func:`aggregate_complaints_by_slot` with the same number of hours.
    The window spans the rest of the delivery's slot and the start of the next, so it is enough to
    check the last complaint of the former and the first of the latter. A delivery that matches
    both is returned twice.
    """
    delivery_time = F.col("delivery_date")
    delivery_slot = time_slot(delivery_time, window_hours)
    exploded_df = deliveries.withColumn(
        SLOT, F.explode(F.array(delivery_slot, delivery_slot + 1))
    )
    join_conditions = [
        F.col(f"delivery.{CUSTOMER_ID_COL}") == F.col(f"complaints.{CUSTOMER_ID_COL}"),
        F.col(f"delivery.{SLOT}") == F.col(f"complaints.{SLOT}"),
        F.col("last") >= delivery_time,
        F.col("first") <= delivery_time + _hours_interval(window_hours),
    ]
    matched_df = exploded_df.alias("delivery").join(
        slots.alias("complaints"), join_conditions, "left_semi"
    )
    return matched_df.drop(SLOT)


def _hours_interval(hours: int) -> Column:
    return F.make_dt_interval(hours=F.lit(hours))
