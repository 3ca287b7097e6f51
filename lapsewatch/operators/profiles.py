"""Per-customer features. Each profile is aggregated before any join."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, MISSING_TOKEN
from lapsewatch.functions.aggregates import (
    activity_span,
    category_counts,
    conditional_counts,
    conditional_share,
    event_rate,
    exact_mean,
    group_totals,
    money_total,
    alias_expressions,
    sum_if,
)
from lapsewatch.functions.temporal import elapsed_days, has_time_of_day, inactive_on
from lapsewatch.operators.point_in_time import filter_as_of, drop_null_customers

# Payment statuses, product and category codes with dedicated features.
IS_PAID = "payment_status = 'Paid'"
IS_UNPAID = "payment_status = 'Not Paid'"
IS_CUSTOM_EVENT = "product_name = 'Custom Events'"
PRODUCT_CODES = range(1, 9)
COMPLAINT_TYPE_CODES = range(1, 10)
SOLUTION_TYPE_CODES = range(1, 5)

# Feature order determines precedence when correlated features are pruned.
SUBSCRIPTION_FEATURES = {
    **group_totals("meals_regular"),
    **group_totals("meals_exceptional"),
    "first_start": "min(start_date)",
    "last_end": "max(end_date)",
    "tenure_days": activity_span("start_date", "end_date"),
    "subscription_count": "count(subscription_id)",
    **conditional_counts(paid_count=IS_PAID, unpaid_count=IS_UNPAID),
    "paid_share": conditional_share(IS_PAID, "subscription_id"),
    "meal_price_mean": exact_mean("meal_price"),
    "product_discount_total": money_total("product_discount"),
    "plan_discount_total": money_total("plan_discount"),
    "discount_total": money_total("total_discount"),
    "price_total": money_total("total_price"),
    "credit_total": money_total("total_credit"),
    "subscribed_days": "sum(duration_days)",
    "duration_mean": "avg(duration_days)",
    "meals_per_day_mean": "avg(meals_per_day)",
    **conditional_counts(
        custom_event_count=IS_CUSTOM_EVENT, other_product_count=f"NOT {IS_CUSTOM_EVENT}"
    ),
}
COMPLAINT_FEATURES = {
    "complaint_count": "count(complaint_id)",
    "last_complaint": "max(complaint_date)",
    "first_complaint": "min(complaint_date)",
    "complaints_per_day": event_rate("complaint_id", "complaint_date"),
    **category_counts("product_id", PRODUCT_CODES, "product"),
    **category_counts("complaint_type_id", COMPLAINT_TYPE_CODES, "complaint_type"),
    **category_counts("solution_type_id", SOLUTION_TYPE_CODES, "solution_type"),
}
DATE_FEATURES = ("first_start", "last_end", "last_complaint", "first_complaint")


def get_subscription_features(*names: str) -> dict[str, str]:
    """Return the named subscription feature expressions, or all 22 by default."""
    return {
        name: SUBSCRIPTION_FEATURES[name] for name in names or SUBSCRIPTION_FEATURES
    }


def build_subscription_profile(
    subscriptions: DataFrame, *feature_names: str, as_of: date | None = None
) -> DataFrame:
    """Aggregate :func:`get_subscription_features` per customer, optionally up to ``as_of``.

    If subscription starts and ends are timestamps, tenure includes fractional days.
    """
    features = get_subscription_features(*feature_names)
    if "tenure_days" in features and has_time_of_day(
        subscriptions, "start_date", "end_date"
    ):
        features |= {
            "tenure_days": elapsed_days(F.min("start_date"), F.max("end_date"))
        }
    if as_of:
        subscriptions = filter_as_of(subscriptions, "start_date", as_of)
    return (
        drop_null_customers(subscriptions)
        .groupBy(CUSTOMER_ID_COL)
        .agg(*alias_expressions(features))
    )


def build_duration_profile(subscriptions: DataFrame, today: date) -> DataFrame:
    """Compute each customer's duration features and inactivity flag at the start of ``today``."""
    time_features = ("first_start", "last_end", "tenure_days", "subscribed_days")
    profile = build_subscription_profile(
        subscriptions, *time_features, "duration_mean", "meals_per_day_mean"
    )
    return profile.withColumn(
        "inactive_now", inactive_on(F.col("last_end"), F.lit(today))
    )


def build_complaint_profile(
    complaints: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Aggregate the 28 complaint features per customer, optionally up to ``as_of``."""
    if as_of:
        complaints = filter_as_of(complaints, "complaint_date", as_of)
    return (
        drop_null_customers(complaints)
        .groupBy(CUSTOMER_ID_COL)
        .agg(*alias_expressions(COMPLAINT_FEATURES))
    )


def with_complaint_count(
    profile: DataFrame, complaints: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add ``complaint_count`` to a customer profile, with 0 for customers without complaints."""
    if as_of:
        complaints = filter_as_of(complaints, "complaint_date", as_of)
    counts = complaints.groupBy(CUSTOMER_ID_COL).agg(
        F.count("*").alias("complaint_count")
    )
    return profile.join(counts, CUSTOMER_ID_COL, "left").fillna(
        0, subset=["complaint_count"]
    )


def with_address(profile: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``region`` (null if unknown) and ``street_id`` (0 if unknown) to a customer profile."""
    return profile.join(customers, CUSTOMER_ID_COL, "left").fillna(
        0, subset=["street_id"]
    )


def map_subscriptions_to_customers(subscriptions: DataFrame) -> DataFrame:
    """Return a deduplicated mapping from subscription ID to non-null customer ID."""
    id_pairs = drop_null_customers(subscriptions).select(
        "subscription_id", CUSTOMER_ID_COL
    )
    return id_pairs.dropDuplicates(["subscription_id"])


def build_delivery_profile(
    deliveries: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Aggregate cleaned deliveries per customer, deduplicating both inputs.

    Deliveries are pre-aggregated by subscription and class before the join to customer IDs.
    ``main_class`` is the most frequent class; ties go to the first in code point order.
    """
    delivery_aggs = {
        "delivery_count": "count(*)",
        "first_delivery": "min(delivery_date)",
        "last_delivery": "max(delivery_date)",
    }
    rollup_aggs = {
        "delivery_count": "sum(delivery_count)",
        "subscription_count": "sum(subscription_count)",
        "first_delivery": "min(first_delivery)",
        "last_delivery": "max(last_delivery)",
    }
    class_aggs = {
        "unclassed_count": sum_if(
            f"delivery_class = '{MISSING_TOKEN}'", "delivery_count"
        ),
        "main_class": "min_by(delivery_class, struct(-delivery_count, delivery_class))",
    }
    class_rank = F.row_number().over(
        Window.partitionBy("subscription_id").orderBy("delivery_class")
    )
    return (
        deliveries.where("subscription_id IS NOT NULL")
        .select("delivery_id", "subscription_id", "delivery_date", "delivery_class")
        .distinct()
        .groupBy("subscription_id", "delivery_class")
        .agg(*alias_expressions(delivery_aggs))
        .withColumn("subscription_count", (class_rank == 1).cast("int"))
        .join(map_subscriptions_to_customers(subscriptions), "subscription_id")
        .groupBy(CUSTOMER_ID_COL, "delivery_class")
        .agg(*alias_expressions(rollup_aggs))
        .groupBy(CUSTOMER_ID_COL)
        .agg(*alias_expressions(rollup_aggs | class_aggs))
    )
