"""Churn rates by customer segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, LABEL_COL
from lapsewatch.functions.aggregates import alias_expressions, sum_or_zero
from lapsewatch.operators.point_in_time import filter_as_of, label_active_subscribers

_COUNT_AGGS = {"customer_count": "count(*)", "churned_count": f"sum({LABEL_COL})"}
_TOTAL_AGGS = {name: sum_or_zero(name) for name in _COUNT_AGGS}


def churn_by_address(customers: DataFrame) -> DataFrame:
    """Roll up labelled customers' churn by street, region and total, with the level in ``grain``."""
    grain_expr = (
        "CASE grouping_id() WHEN 0 THEN 'street' WHEN 1 THEN 'region' ELSE 'total' END"
    )
    street_counts = customers.groupBy("region", "street_id").agg(
        *alias_expressions(_COUNT_AGGS)
    )
    rollup_counts = street_counts.rollup("region", "street_id").agg(
        *alias_expressions({"grain": grain_expr} | _TOTAL_AGGS)
    )
    return _with_churn_rate(
        rollup_counts.select("grain", "region", "street_id", *_COUNT_AGGS)
    )


def churn_by_last_complaint(
    subscriptions: DataFrame, complaints: DataFrame, as_of: date
) -> DataFrame:
    """Compute churn for customers active on ``as_of``, by latest complaint type and solution."""
    code_cols = ("complaint_type_id", "solution_type_id")
    latest_complaints = (
        filter_as_of(complaints, "complaint_date", as_of)
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            F.max(F.struct("complaint_date", "complaint_id", *code_cols)).alias(
                "latest"
            )
        )
    )
    group_exprs = {"complained": "latest IS NOT NULL"} | {
        name: f"latest.{name}" for name in code_cols
    }
    customers = label_active_subscribers(subscriptions, as_of).join(
        latest_complaints, CUSTOMER_ID_COL, "left"
    )
    return _with_churn_rate(
        customers.groupBy(*alias_expressions(group_exprs)).agg(
            *alias_expressions(_COUNT_AGGS)
        )
    )


def churn_by_price_plan(
    subscriptions: DataFrame, plans: DataFrame, as_of: date
) -> DataFrame:
    """Compute churn for customers active on ``as_of``, by their latest active subscription's plan.

    Every plan has a row. Customers with a null or unknown plan are grouped in an extra null row.
    """
    current_plan_agg = {
        "held_plan": "max_by(plan_id, struct(start_date, subscription_id))"
    }
    customers = label_active_subscribers(subscriptions, as_of, current_plan_agg)
    plan_counts = customers.groupBy("held_plan").agg(*alias_expressions(_COUNT_AGGS))
    joined_df = plans.join(plan_counts, F.col("plan_id") == F.col("held_plan"), "full")
    return _with_churn_rate(
        joined_df.groupBy("plan_id", "plan_type", "discount_pct").agg(
            *alias_expressions(_TOTAL_AGGS)
        )
    )


def _with_churn_rate(segment_counts: DataFrame) -> DataFrame:
    return segment_counts.withColumn(
        "churn_rate", F.try_divide("churned_count", "customer_count")
    )
