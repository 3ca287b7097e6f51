"""Retention, churn and revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.defaults import CUSTOMER_ID_COL, EXTRACT_DATE, VALIDATION_DATE
from lapsewatch.operators import breakdowns, intervals, lifecycle, sketches
from lapsewatch.operators.point_in_time import label_subscribers
from lapsewatch.operators.profiles import with_address
from lapsewatch.plans import _inputs
from lapsewatch.sources.storage import new_scratch_path, write_table
from lapsewatch.sources.tables import read_table


def churn_by_region_street(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute the churn rate by region and street, with subtotals and a grand total."""
    labels = label_subscribers(read_table(spark, data_dir, "subscriptions"), [as_of])
    labels_with_address = with_address(labels, read_table(spark, data_dir, "customers"))
    return breakdowns.churn_by_address(labels_with_address)


def churn_by_last_complaint(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute the churn rate of active customers by their latest complaint's type and solution."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    complaints = _inputs.complaints(spark, data_dir)
    return breakdowns.churn_by_last_complaint(subscriptions, complaints, as_of)


def churn_by_price_plan(
    spark: SparkSession, data_dir: str, as_of: date = VALIDATION_DATE
) -> DataFrame:
    """Compute the churn rate of active customers by their current price plan."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    plans = read_table(spark, data_dir, "price_plans")
    return breakdowns.churn_by_price_plan(subscriptions, plans, as_of)


def monthly_subscriber_flows(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Count active, new, returning and churned customers for each completed month."""
    return lifecycle.compute_monthly_flows(
        read_table(spark, data_dir, "subscriptions"), today
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Compute the retention rate of each monthly acquisition cohort in every later month."""
    return lifecycle.compute_cohort_retention(
        read_table(spark, data_dir, "subscriptions"), today
    )


def customer_survival_curve(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Estimate a survival curve per region, treating active subscribers as right-censored."""
    lifetimes = lifecycle.compute_lifetimes(
        read_table(spark, data_dir, "subscriptions"), today
    )
    lifetimes_with_address = with_address(
        lifetimes, read_table(spark, data_dir, "customers")
    )
    return lifecycle.estimate_survival_curve(lifetimes_with_address, ["region"])


def win_back_rates(
    spark: SparkSession, data_dir: str, today: date = EXTRACT_DATE
) -> DataFrame:
    """Compute organic reactivation rates by lapse quarter, the baseline for win-back campaigns."""
    return lifecycle.compute_win_back_rates(
        read_table(spark, data_dir, "subscriptions"), today
    )


def subscriber_state_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = EXTRACT_DATE,
    months_ahead: int = 24,
) -> DataFrame:
    """Forecast monthly active, lapsed and dormant counts for existing customers."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return lifecycle.forecast_states(subscriptions, today, months_ahead=months_ahead)


def monthly_earned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and meals by month and product, prorating each subscription by day."""
    return intervals.prorate_revenue_by_month(_inputs.subscriptions(spark, data_dir))


def approx_distinct_subscribers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct subscribers by month, by year and overall."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    monthly_sketches = sketches.build_monthly_sketches(
        subscriptions, CUSTOMER_ID_COL, "start_date"
    )
    stored_sketches = write_table(
        monthly_sketches, output or new_scratch_path(spark, "subscriber-sketches")
    )
    return sketches.estimate_distinct_by_period(stored_sketches).withColumnRenamed(
        "estimate", "customer_estimate"
    )
