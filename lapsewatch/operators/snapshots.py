"""Wide per-customer feature tables, over the full history or as labelled as-of snapshots."""

from collections.abc import Mapping, Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, HORIZON_MONTHS, LABEL_COL
from lapsewatch.functions.aggregates import alias_expressions
from lapsewatch.functions.temporal import inactive_on, inactivity_flags
from lapsewatch.operators import profiles
from lapsewatch.operators.cleaning import CustomerTables
from lapsewatch.operators.missing import fill_null_numeric
from lapsewatch.operators.point_in_time import (
    AS_OF,
    BOUNDED_LABEL,
    filter_as_of,
    explode_as_of_dates,
    label_subscribers,
    per_day_and_customer,
    drop_null_customers,
)
from lapsewatch.operators.profiles import (
    COMPLAINT_FEATURES,
    DATE_FEATURES,
    SUBSCRIPTION_FEATURES,
)

SPLIT_COLUMN = "split_name"

FACTS_PER_TASK = 250_000

# Snapshot columns available as model features.
CATEGORICAL_FEATURES = ("region", "street_id")
INACTIVITY_FLAGS = ("inactive_12m", "inactive_6m", "inactive_now")
NUMERIC_FEATURES = tuple(
    name
    for name in (*SUBSCRIPTION_FEATURES, *INACTIVITY_FLAGS, *COMPLAINT_FEATURES)
    if name not in DATE_FEATURES
)


def build_customer_base_table(tables: CustomerTables, today: date) -> DataFrame:
    """Build all features over the full history for every customer found in any table.

    Numeric nulls, including flags, become 0, so customers who never subscribed are not inactive.
    """
    flags = inactivity_flags(F.col("last_end"), F.lit(today))
    subscription_profile = profiles.build_subscription_profile(
        tables.subscriptions
    ).withColumns(flags)
    complaint_profile = profiles.build_complaint_profile(tables.complaints)
    with_complaints = tables.customers.join(complaint_profile, CUSTOMER_ID_COL, "full")
    return fill_null_numeric(
        with_complaints.join(subscription_profile, CUSTOMER_ID_COL, "full")
    )


def build_snapshots(
    tables: CustomerTables,
    days: Sequence[date],
    horizon_months: int = HORIZON_MONTHS,
    bounded: bool = False,
) -> DataFrame:
    """Build a labelled row per ``as_of`` date and customer who subscribed or complained by then.

    Features use only facts up to the end of that date. ``bounded`` selects the label that ignores
    reactivations after the horizon. Numeric nulls become 0, so complaint-only customers are
    labelled as not churned.

    Each table is scanned and shuffled once, regardless of the number of dates. A full outer join
    does not preserve partitioning, so it runs last, after customer attributes are joined to both
    sides.
    """
    join_keys = [AS_OF, CUSTOMER_ID_COL]
    flags = inactivity_flags(F.col("last_end"), F.col(AS_OF))
    subscription_profile = label_subscribers(
        tables.subscriptions, days, SUBSCRIPTION_FEATURES, horizon_months
    ).withColumns(flags | {LABEL_COL: F.col(BOUNDED_LABEL if bounded else LABEL_COL)})
    complaints = filter_as_of(
        drop_null_customers(tables.complaints), "complaint_date", max(days)
    )
    as_of_complaints = explode_as_of_dates(complaints, days).where(
        f"date(complaint_date) <= {AS_OF}"
    )
    complaint_profile = per_day_and_customer(as_of_complaints, days, COMPLAINT_FEATURES)
    # Force a sort-merge join. Millions of customers can compress below the broadcast threshold, but
    # broadcasting saves nothing because both profiles are shuffled and sorted by these keys anyway.
    customers = explode_as_of_dates(tables.customers, days).hint("merge")
    left = subscription_profile.join(customers, join_keys, "left").alias("subscriber")
    right = complaint_profile.join(customers, join_keys, "left").alias("complainer")
    attributes = [
        f"coalesce(subscriber.{name}, complainer.{name}) AS {name}"
        for name in tables.customers.columns
        if name != CUSTOMER_ID_COL
    ]
    columns = [
        *join_keys,
        *attributes,
        *SUBSCRIPTION_FEATURES,
        *INACTIVITY_FLAGS,
        LABEL_COL,
        *COMPLAINT_FEATURES,
    ]
    return fill_null_numeric(left.join(right, join_keys, "full").selectExpr(*columns))


def repartition_by_customer(tables: CustomerTables) -> CustomerTables:
    """Rebalance large stored fact tables by customer ID for :func:`build_snapshots`.

    Facts are stored in time order, so a task reading part of a large table sees most customers only
    once or twice, yet buffers and shuffles a wide partial aggregate per customer and date. It is
    cheaper to shuffle the narrow fact rows first. Rebalancing still splits skewed partitions.
    """

    def rebalance(df: DataFrame) -> DataFrame:
        num_partitions = ceil(df.count() / FACTS_PER_TASK)
        return (
            df.hint("rebalance", num_partitions, CUSTOMER_ID_COL)
            if num_partitions > 1
            else df
        )

    return CustomerTables(
        tables.customers, rebalance(tables.subscriptions), rebalance(tables.complaints)
    )


def snapshot(tables: CustomerTables, as_of: date, bounded: bool = False) -> DataFrame:
    """Run :func:`build_snapshots` for a single date."""
    return build_snapshots(tables, [as_of], bounded=bounded).drop(AS_OF)


def build_account_features(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Build the snapshot features that do not depend on complaints, for every known customer."""
    flags = inactivity_flags(F.col("last_end"), F.lit(as_of))
    subscription_profile = profiles.build_subscription_profile(
        subscriptions, as_of=as_of
    ).withColumns(flags)
    return customers.join(subscription_profile, CUSTOMER_ID_COL, "full")


def out_of_time_split(
    tables: CustomerTables, splits: Mapping[str, date], bounded: bool = False
) -> DataFrame:
    """Build one snapshot per split date, identified by ``split_name``.

    A model is trained on an earlier date and evaluated on a later one. There is no sampling, so the
    same customers appear in both.
    """
    return _assign_split_names(
        build_snapshots(tables, list(splits.values()), bounded=bounded), splits
    )


def get_split_members(tables: CustomerTables, splits: Mapping[str, date]) -> DataFrame:
    """Return each split's customers and their addresses, without building features."""
    customers = _aggregate_customer_milestones(
        tables.subscriptions, tables.complaints
    ).select(CUSTOMER_ID_COL, "first_fact")
    with_addresses = profiles.with_address(customers, tables.customers)
    members = explode_as_of_dates(with_addresses, list(splits.values())).where(
        f"first_fact <= {AS_OF}"
    )
    return _assign_split_names(members.drop("first_fact"), splits)


def compute_split_counts(
    subscriptions: DataFrame,
    complaints: DataFrame,
    splits: Mapping[str, date],
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute the size, class balance and overlap of the splits, without building features."""
    in_every_split = F.col("first_fact") <= min(splits.values())

    def build_counts_struct(name: str, day: date) -> Column:
        member_count = F.count_if(F.col("first_fact") <= day)
        is_subscriber = F.col("first_start") <= day
        has_churned = (
            inactive_on(F.col("last_end"), F.add_months(F.lit(day), horizon_months))
            == 1
        )
        return F.struct(
            F.lit(name).alias(SPLIT_COLUMN),
            F.lit(day).alias(AS_OF),
            member_count.alias("row_count"),
            F.count_if(is_subscriber).alias("subscriber_count"),
            (member_count - F.count_if(is_subscriber)).alias("complaint_only_count"),
            F.count_if(is_subscriber & has_churned).alias("churned_count"),
            F.count_if(in_every_split).alias("shared_count"),
        )

    split_counts = F.array(
        *[build_counts_struct(name, day) for name, day in splits.items()]
    )
    customers = _aggregate_customer_milestones(subscriptions, complaints)
    return customers.agg(split_counts.alias("splits")).select(F.inline("splits"))


def count_late_arrivals(
    subscriptions: DataFrame, complaints: DataFrame, splits: Mapping[str, date]
) -> DataFrame:
    """Count late-arriving facts per split: those dated by the split date but loaded after it.

    Such facts are unavailable at inference time. Without them, ``unseen_count`` customers would
    have no row on that date, and ``seemed_inactive_count`` active customers would appear inactive.
    """
    subscription_facts = subscriptions.selectExpr(
        CUSTOMER_ID_COL, "start_date AS day", "end_date", "loaded_on"
    )
    complaint_facts = complaints.selectExpr(
        CUSTOMER_ID_COL, "date(complaint_date) AS day", "loaded_on"
    )
    is_late = f"loaded_on > {AS_OF}"
    customer_aggs = {
        "facts": "count(*)",
        "late_facts": f"count_if({is_late})",
        "running": f"count_if(end_date > {AS_OF})",
        "late_running": f"count_if(end_date > {AS_OF} AND {is_late})",
    }
    split_aggs = {
        "fact_count": "sum(facts)",
        "late_fact_count": "sum(late_facts)",
        "customer_count": "count(*)",
        "affected_count": "count_if(late_facts > 0)",
        "unseen_count": "count_if(late_facts = facts)",
        "seemed_inactive_count": "count_if(running > 0 AND late_running = running)",
    }
    facts = drop_null_customers(
        subscription_facts.unionByName(complaint_facts, allowMissingColumns=True)
    )
    counts = (
        explode_as_of_dates(facts, list(splits.values()))
        .where(f"day <= {AS_OF}")
        .groupBy(AS_OF, CUSTOMER_ID_COL)
        .agg(*alias_expressions(customer_aggs))
        .groupBy(AS_OF)
        .agg(*alias_expressions(split_aggs))
    )
    return _assign_split_names(counts, splits)


def _aggregate_customer_milestones(
    subscriptions: DataFrame, complaints: DataFrame
) -> DataFrame:
    subscription_facts = subscriptions.select(CUSTOMER_ID_COL, "start_date", "end_date")
    complaint_facts = complaints.selectExpr(
        CUSTOMER_ID_COL, "date(complaint_date) AS complaint_day"
    )
    milestone_aggs = {
        "first_start": "min(start_date)",
        "first_fact": "min(least(start_date, complaint_day))",
        "last_end": "max(end_date)",
    }
    facts = drop_null_customers(
        subscription_facts.unionByName(complaint_facts, allowMissingColumns=True)
    )
    return facts.groupBy(CUSTOMER_ID_COL).agg(*alias_expressions(milestone_aggs))


def _assign_split_names(df: DataFrame, splits: Mapping[str, date]) -> DataFrame:
    if len(set(splits.values())) < len(splits):
        raise ValueError("each split needs a day of its own")
    split_by_date = F.create_map(
        *[F.lit(item) for name, day in splits.items() for item in (day, name)]
    )
    return df.select(split_by_date[F.col(AS_OF)].alias(SPLIT_COLUMN), "*").drop(AS_OF)
