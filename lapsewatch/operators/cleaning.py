"""Row-level cleaning rules for the raw tables, for both batch and streaming DataFrames."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.parsing import MONEY_TYPE, presence_flag
from lapsewatch.functions.temporal import (
    duration_days,
    elapsed_days,
    has_time_of_day,
    rate_per_day,
)
from lapsewatch.operators import missing

# Typical number of extra meals, keyed by the subscription's number of regular meals.
DEFAULT_EXTRA_MEALS = {76: 12, 152: 13, 304: 13, 329: 17}

# Fill values for missing descriptions.
MISSING_DESCRIPTIONS = {"solution_desc": "no solution", "feedback_desc": "no response"}

COMPLAINT_CODE_COLS = ("product_id", "solution_type_id", "feedback_type_id")
AMOUNT_COLS = (
    "meal_price",
    "product_discount",
    "plan_discount",
    "total_discount",
    "total_price",
    "total_credit",
)


class CustomerTables(NamedTuple):
    """The three cleaned tables used to build customer features."""

    customers: DataFrame
    subscriptions: DataFrame
    complaints: DataFrame


def clean_subscriptions(raw_df: DataFrame) -> DataFrame:
    """Cast amounts, impute extra meals, and add the renewal flag, duration and meals per day.

    Durations are whole days for dates and fractional days for timestamps.
    """
    duration_fn = (
        elapsed_days
        if has_time_of_day(raw_df, "start_date", "end_date")
        else duration_days
    )
    duration = duration_fn(F.col("start_date"), F.col("end_date"))
    derived_cols = {
        "renewed": presence_flag(F.col("renewal_date")),
        "duration_days": duration,
        "meals_per_day": rate_per_day(F.col("meals_regular"), duration),
    }
    typed_df = missing.cast_columns(
        raw_df, dict.fromkeys(AMOUNT_COLS, MONEY_TYPE)
    ).withColumns(derived_cols)
    return missing.impute_by_lookup(
        typed_df, "meals_exceptional", "meals_regular", DEFAULT_EXTRA_MEALS
    )


def clean_complaints(raw_df: DataFrame) -> DataFrame:
    """Cast code columns, using 0 for unknown, and fill missing solution and feedback text."""
    typed_df = missing.replace_missing_codes(raw_df, COMPLAINT_CODE_COLS)
    return missing.replace_missing_text(typed_df, MISSING_DESCRIPTIONS)


def clean_deliveries(raw_df: DataFrame) -> DataFrame:
    """Fill missing delivery classes with ``NA``."""
    return missing.fill_null_text(raw_df, ["delivery_class"])


def clean_customer_tables(raw_tables: Mapping[str, DataFrame]) -> CustomerTables:
    """Return customers with cleaned subscriptions and complaints, given raw tables by name."""
    return CustomerTables(
        customers=raw_tables["customers"],
        subscriptions=clean_subscriptions(raw_tables["subscriptions"]),
        complaints=clean_complaints(raw_tables["complaints"]),
    )
