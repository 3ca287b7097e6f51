"""Customer lifecycle metrics: monthly flows, cohort retention, survival, win-back and forecasts."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, HORIZON_MONTHS
from lapsewatch.functions.aggregates import (
    conditional_counts,
    alias_expressions,
    sum_if,
)
from lapsewatch.functions.temporal import add_months, month_number, month_start
from lapsewatch.operators.intervals import (
    merge_intervals,
    build_coverage_periods,
    filter_valid_subscriptions,
)
from lapsewatch.operators.point_in_time import filter_as_of, drop_null_customers
from lapsewatch.sources.tables import create_local_dataframe

STATES = ("active", "lapsed", "dormant")


def compute_monthly_flows(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Count active, new, returned and lost customers for each month completed before ``as_of``."""
    flows = _compute_flows(subscriptions, as_of)
    return flows.select(month_start(F.col("month")).alias("month_start"), "*").drop(
        "month"
    )


def compute_cohort_retention(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the retention rate of each monthly acquisition cohort for every completed month."""
    return _compute_flows(subscriptions, as_of, "cohort").select(
        month_start(F.col("cohort")).alias("cohort_month"),
        *alias_expressions(
            {
                "months_since": "month - cohort",
                "cohort_size": "sum(new_count) OVER (PARTITION BY cohort)",
                "active_count": "active_count",
                "retention": "active_count / sum(new_count) OVER (PARTITION BY cohort)",
            }
        ),
    )


def compute_lifetimes(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's lifetime in days, censored at ``as_of``, and whether they lapsed."""
    last_end = F.max("end_date")
    lifetime_aggs = {
        "lifetime_days": F.datediff(
            F.least(last_end, F.lit(as_of)), F.min("start_date")
        ),
        "lapsed": last_end <= as_of,
    }
    started_subscriptions = filter_as_of(
        filter_valid_subscriptions(drop_null_customers(subscriptions)),
        "start_date",
        as_of,
    )
    return started_subscriptions.groupBy(CUSTOMER_ID_COL).agg(
        *alias_expressions(lifetime_aggs)
    )


def estimate_survival_curve(
    lifetimes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Estimate a Kaplan-Meier curve per group from the output of :func:`compute_lifetimes`.

    Customers who have not lapsed are right-censored at their observed lifetime. The windows run
    over one row per distinct lifetime rather than one per customer.
    """
    cumulative_window = Window.partitionBy(*group_cols).orderBy("lifetime_days")
    at_risk_window = Window.partitionBy(*group_cols).orderBy(F.desc("lifetime_days"))
    count_aggs = conditional_counts(lapsed_count="lapsed", censored_count="NOT lapsed")
    return (
        lifetimes.groupBy(*group_cols, "lifetime_days")
        .agg(*alias_expressions(count_aggs))
        .withColumn(
            "at_risk", F.expr("sum(lapsed_count + censored_count)").over(at_risk_window)
        )
        .withColumn(
            "survival",
            F.product(F.expr("1 - lapsed_count / at_risk")).over(cumulative_window),
        )
        .select(*group_cols, "lifetime_days", "at_risk", *count_aggs, "survival")
    )


def compute_win_back_rates(
    subscriptions: DataFrame,
    as_of: date,
    horizon_days: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Compute the share of lapses followed by a resubscription, per lapse quarter and horizon.

    A lapse counts only once the horizon has fully elapsed, so recent quarters are not understated.
    """
    next_start = F.lead("spell_start").over(
        Window.partitionBy(CUSTOMER_ID_COL).orderBy("spell_no")
    )
    count_aggs = {
        "lapse_count": "count(*)",
        "returned_count": "count_if(days_away <= within_days)",
    }
    return (
        build_coverage_periods(filter_as_of(subscriptions, "start_date", as_of))
        .withColumn("days_away", F.datediff(next_start, "spell_end"))
        .withColumn("within_days", F.explode(F.lit(list(horizon_days))))
        .where(F.date_add("spell_end", "within_days") <= as_of)
        .groupBy(F.trunc("spell_end", "quarter").alias("quarter_start"), "within_days")
        .agg(*alias_expressions(count_aggs))
        .withColumn("win_back_rate", F.expr("returned_count / lapse_count"))
    )


def count_state_transitions(
    subscriptions: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Count customer transitions from ``state`` to ``next_state`` between consecutive snapshots.

    States are indices into ``STATES``. Rows with a null ``next_state`` belong to the last snapshot.
    """

    def build_state_expr(day: date) -> Column:
        last_end = f"max(CASE WHEN start_date <= DATE '{day}' THEN end_date END)"
        return F.expr(f"""CASE WHEN {last_end} > DATE '{day}' THEN 0
                     WHEN {last_end} > DATE '{add_months(day, -HORIZON_MONTHS)}' THEN 1
                     WHEN min(start_date) <= DATE '{day}' THEN 2 END""")

    return (
        filter_as_of(
            drop_null_customers(subscriptions), "start_date", max(snapshot_dates)
        )
        .groupBy(CUSTOMER_ID_COL)
        .agg(
            F.array(*[build_state_expr(day) for day in sorted(snapshot_dates)]).alias(
                "states"
            )
        )
        .selectExpr("states", "posexplode(states) AS (place, state)")
        .where("state IS NOT NULL")
        .groupBy("state", F.expr("get(states, place + 1) AS next_state"))
        .count()
    )


def forecast_states(
    subscriptions: DataFrame,
    as_of: date,
    lookback_months: int = 12,
    months_ahead: int = 24,
) -> DataFrame:
    """Forecast customer counts per state with a Markov chain fitted to recent monthly transitions.

    States with no observed transitions from them are absorbing, and no new customers are added.
    """
    snapshot_dates = [
        add_months(as_of, -offset) for offset in range(lookback_months + 1)
    ]
    transition_counts = np.zeros((len(STATES), len(STATES)))
    expected_counts = np.zeros(len(STATES))
    for state, next_state, customer_count in count_state_transitions(
        subscriptions, snapshot_dates
    ).collect():
        if next_state is None:
            expected_counts[state] = customer_count
        else:
            transition_counts[state, next_state] = customer_count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = []
    for month in range(months_ahead + 1):
        rows += [
            (month, *state)
            for state in zip(STATES, expected_counts.tolist(), strict=True)
        ]
        expected_counts = expected_counts @ transition_matrix
    schema = "months_ahead int, state_name string, expected_customers double"
    return create_local_dataframe(subscriptions.sparkSession, rows, schema)


def _compute_flows(
    subscriptions: DataFrame, as_of: date, *group_cols: str
) -> DataFrame:
    """Compute customer flows per ``month`` number, overall or by ``cohort``.

    Each run of active months becomes one start event and one end event, regardless of its length.
    Only the monthly event counts are carried forward to later months.
    """
    last_complete_month = month_number(F.lit(as_of)) - 1
    month_intervals = (
        filter_as_of(
            filter_valid_subscriptions(drop_null_customers(subscriptions)),
            "start_date",
            as_of,
        )
        .groupBy(CUSTOMER_ID_COL, month_number(F.col("start_date")).alias("first"))
        .agg(month_number(F.max("end_date")).alias("last"))
    )
    event_aggs = conditional_counts(
        new_count="arrives AND run_no = 1",
        returned_count="arrives AND run_no > 1",
        lost_count="NOT arrives",
    )
    flow_aggs = {"active_count": "sum(new_count + returned_count - lost_count)"}
    flow_aggs |= {name: sum_if("moved_in = month", name) for name in event_aggs}
    return (
        merge_intervals(month_intervals, 1)
        .withColumn("cohort", F.min("first").over(Window.partitionBy(CUSTOMER_ID_COL)))
        .selectExpr(
            *group_cols,
            "run_no",
            "stack(2, first, true, last + 1, false) AS (moved_in, arrives)",
        )
        .where(F.col("moved_in") <= last_complete_month)
        .groupBy(*group_cols, "moved_in")
        .agg(*alias_expressions(event_aggs))
        .withColumn("month", F.explode(F.sequence("moved_in", last_complete_month)))
        .groupBy(*group_cols, "month")
        .agg(*alias_expressions(flow_aggs))
    )
