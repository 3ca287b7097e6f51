"""Subscription date ranges: interval merging, range joins to events and monthly proration.

A subscription covers its start date through its end date, inclusive. Subscriptions are aggregated
to distinct dates before any window or join, so a task's rows per customer are bounded by the
number of dates, regardless of how many subscriptions that customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL
from lapsewatch.functions.aggregates import alias_expressions, sum_or_zero, sums
from lapsewatch.operators.point_in_time import drop_null_customers

# Range join bin size. Larger blocks yield fewer segments, but each is compared with more days.
BLOCK_DAYS = 128


def filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Keep subscriptions that cover at least one day."""
    return subscriptions.where("end_date >= start_date")


def merge_intervals(
    intervals: DataFrame, max_gap: Column | int, *sum_cols: str
) -> DataFrame:
    """Merge each customer's intervals from ``first`` to ``last`` into runs, numbered ``run_no``.

    An interval extends a run if it starts at most ``max_gap`` after the run's end. ``first`` must
    be unique per customer. The ``sum_cols`` columns are summed per run.
    """
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("first")
    max_previous_end = F.max("last").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            F.when(F.col("first") <= max_previous_end + max_gap, 0).otherwise(1),
        )
        .withColumn("run_no", F.sum("opens").over(customer_window).cast("int"))
        .groupBy(CUSTOMER_ID_COL, "run_no")
        .agg(
            *alias_expressions({"first": "min(first)", "last": "max(last)"}),
            *sums(*sum_cols),
        )
    )


def build_coverage_periods(subscriptions: DataFrame) -> DataFrame:
    """Return each customer's continuous coverage periods and the gap in days before each."""
    interval_aggs = {
        "last": "max(end_date)",
        "subscription_count": "count(DISTINCT subscription_id)",
    }
    intervals = (
        filter_valid_subscriptions(drop_null_customers(subscriptions))
        .groupBy(CUSTOMER_ID_COL, F.col("start_date").alias("first"))
        .agg(*alias_expressions(interval_aggs))
    )
    previous_end = f"lag(last) OVER (PARTITION BY {CUSTOMER_ID_COL} ORDER BY run_no)"
    return merge_intervals(intervals, 1, "subscription_count").selectExpr(
        CUSTOMER_ID_COL,
        "run_no AS spell_no",
        "first AS spell_start",
        "last AS spell_end",
        "datediff(last, first) + 1 AS covered_days",
        "subscription_count",
        f"datediff(first, {previous_end}) - 1 AS gap_days",
    )


def match_complaints_to_subscriptions(
    complaints: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Match each distinct complaint to the subscriptions that cover its date.

    ``covering_count`` is the number of matches. ``subscription_id`` and ``days_left`` come from the
    match with the latest start date, with ties broken by highest ID.
    """
    events = complaints.selectExpr(
        "complaint_id", CUSTOMER_ID_COL, "unix_date(date(complaint_date)) day"
    )
    return (
        events.distinct()
        .join(
            _find_covering_subscriptions(events, subscriptions),
            [CUSTOMER_ID_COL, "day"],
            "left",
        )
        .selectExpr(
            "complaint_id",
            CUSTOMER_ID_COL,
            "coalesce(covering_count, 0) AS covering_count",
            "latest.subscription_id",
            "latest.end_day - day AS days_left",
        )
    )


def prorate_revenue_by_month(subscriptions: DataFrame) -> DataFrame:
    """Prorate cleaned subscriptions' prices and meals by day, and sum them by month and product.

    Subscriptions with the same product and dates are aggregated before being exploded into months.
    """
    group_cols = ("product_name", "start_date", "end_date")
    total_aggs = {
        "subscription_count": "count(*)",
        "price": sum_or_zero("total_price"),
        "meals": sum_or_zero("meals_regular"),
    }
    months_expr = "sequence(trunc(start_date, 'month'), end_date, INTERVAL 1 MONTH)"
    overlap_expr = "datediff(least(end_date, last_day(month_start)), greatest(start_date, month_start))"
    prorated_aggs = {"revenue": "sum(share * price)", "meals": "sum(share * meals)"}
    return (
        filter_valid_subscriptions(subscriptions)
        .select("subscription_id", *group_cols, "total_price", "meals_regular")
        .distinct()
        .groupBy(*group_cols)
        .agg(*alias_expressions(total_aggs))
        .withColumn("month_start", F.explode(F.expr(months_expr)))
        .withColumn(
            "share",
            F.expr(f"({overlap_expr} + 1) / (datediff(end_date, start_date) + 1)"),
        )
        .groupBy("month_start", "product_name")
        .agg(*sums("subscription_count"), *alias_expressions(prorated_aggs))
    )


def _find_covering_subscriptions(
    events: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Return ``covering_count`` and the ``latest`` subscription per customer and covered event day.

    Subscriptions are split at fixed-size block boundaries, and identical segments are aggregated.
    This turns the range join into an equi-join with a bounded number of rows per customer and
    block on both sides. Blocks are only generated within the events' date range, so far-future
    end dates add no cost.
    """
    min_day, max_day = events.selectExpr(
        "coalesce(min(day), 0)", "coalesce(max(day), 0)"
    ).first()
    clipped_start = f"greatest(start_day, {min_day})"
    clipped_end = f"least(end_day, {max_day})"
    segment_bounds = {
        "first": f"greatest(start_day, block * {BLOCK_DAYS})",
        "last": f"least(end_day, (block + 1) * {BLOCK_DAYS} - 1)",
    }
    coverage_aggs = {
        "covering_count": "count(*)",
        "latest": "max(struct(start_day, subscription_id, end_day))",
    }
    segments = (
        filter_valid_subscriptions(drop_null_customers(subscriptions))
        .withColumns(
            {"start_day": F.unix_date("start_date"), "end_day": F.unix_date("end_date")}
        )
        .where(f"{clipped_start} <= {clipped_end}")
        .select("subscription_id", CUSTOMER_ID_COL, "start_day", "end_day")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({_block_index_expr(clipped_start)}, {_block_index_expr(clipped_end)})) AS block",
        )
        .groupBy(CUSTOMER_ID_COL, "block", *alias_expressions(segment_bounds))
        .agg(*alias_expressions(coverage_aggs))
    )
    events_by_block = events.groupBy(
        CUSTOMER_ID_COL, *alias_expressions({"block": _block_index_expr("day")})
    )
    return (
        segments.join(
            events_by_block.agg(F.collect_set("day").alias("days")),
            [CUSTOMER_ID_COL, "block"],
        )
        .withColumn("day", F.explode("days"))
        .where("day BETWEEN first AND last")
        .groupBy(CUSTOMER_ID_COL, "day")
        .agg(*sums("covering_count"), F.max("latest").alias("latest"))
    )


def _block_index_expr(day_expr: str) -> str:
    return f"int(floor({day_expr} / {BLOCK_DAYS}))"
