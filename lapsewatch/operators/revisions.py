"""Bitemporal snapshots, reconstructed from the subscription revision history.

An extract holds only the current state of each subscription. Later payments, corrected end dates
and late-arriving rows would all leak future data into a historical snapshot's features.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.defaults import CUSTOMER_ID_COL, HORIZON_MONTHS, LABEL_COL
from lapsewatch.functions.temporal import inactive_on
from lapsewatch.operators.cleaning import clean_customer_tables
from lapsewatch.operators.point_in_time import (
    AS_OF,
    filter_after,
    explode_as_of_dates,
    drop_null_customers,
)
from lapsewatch.operators.snapshots import build_snapshots
from lapsewatch.sources.tables import union_all

_IS_CURRENT_AS_OF = f"replaced_at IS NULL OR date(replaced_at) > {AS_OF}"
_IS_LOADED_AS_OF = f"loaded_on IS NULL OR loaded_on <= {AS_OF}"


def get_versions_as_of(
    subscriptions: DataFrame, revisions: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the version of each subscription in effect at the end of each ``as_of`` date.

    This is the earliest revision superseded after that date, falling back to the current row. A
    subscription with neither had already been deleted. Each version is shuffled once, regardless
    of the number of dates.
    """
    versions = union_all(
        [subscriptions, filter_after(revisions, "replaced_at", min(days))]
    )
    version_window = Window.partitionBy("subscription_id").orderBy(
        F.asc_nulls_last("replaced_at"), "revision_id"
    )
    # The struct distinguishes a first version (null struct) from one that follows a duplicate of
    # the current row (null replaced_at).
    with_previous = versions.withColumn(
        "_previous", F.lag(F.struct("replaced_at")).over(version_window)
    )
    has_taken_effect = f"_previous IS NULL OR date(_previous.replaced_at) <= {AS_OF}"
    effective_versions = (
        explode_as_of_dates(with_previous, days)
        .where(has_taken_effect)
        .where(_IS_CURRENT_AS_OF)
    )
    return effective_versions.select(AS_OF, *subscriptions.columns)


def build_bitemporal_snapshots(
    raw_tables: Mapping[str, DataFrame],
    days: Sequence[date],
    horizon_months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Build labelled snapshots whose features use only the versions and rows loaded by each date.

    ``raw_tables`` holds the three customer tables and ``subscription_revisions``. Only the label
    uses later data: it is derived from the current state of the subscriptions.
    """
    # Dropping a current row exposes no other version, so late arrivals can be filtered out early.
    loaded = raw_tables["subscriptions"].where(
        F.isnull("loaded_on") | (F.col("loaded_on") <= max(days))
    )
    versions = get_versions_as_of(
        loaded, raw_tables["subscription_revisions"], days
    ).where(_IS_LOADED_AS_OF)
    # Partitioned by subscription ID, nearly every version would yield a wide partial aggregate.
    # Rebalancing co-locates each customer's versions first, and still splits skewed partitions.
    rebalanced = drop_null_customers(versions).hint("rebalance", CUSTOMER_ID_COL)
    as_of_tables = {
        "customers": raw_tables["customers"],
        "subscriptions": rebalanced,
        "complaints": explode_as_of_dates(raw_tables["complaints"], days).where(
            _IS_LOADED_AS_OF
        ),
    }
    features = build_snapshots(clean_customer_tables(as_of_tables), days)
    current_subscriptions = drop_null_customers(raw_tables["subscriptions"])
    last_end_dates = current_subscriptions.groupBy(CUSTOMER_ID_COL).agg(
        F.max("end_date").alias("_end")
    )
    churned = inactive_on(F.col("_end"), F.add_months(AS_OF, horizon_months))
    label = F.when(F.col("subscription_count") > 0, churned).otherwise(0)
    return (
        features.join(last_end_dates, CUSTOMER_ID_COL, "left")
        .withColumn(LABEL_COL, label)
        .select(*features.columns)
    )
