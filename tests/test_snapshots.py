"""Test the base table, snapshots and labels against hand-computed values for six customers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lapsewatch.defaults import EXTRACT_DATE, TRAIN_DATE, VALIDATION_DATE
from lapsewatch.operators import snapshots
from lapsewatch.operators.cleaning import CustomerTables, clean_customer_tables
from tests.support import make_raw_table, rows

CUSTOMERS = [(1, "north", 10), (2, "north", 9), (3, "south", 2), (4, "west", 2)]
SUBSCRIPTIONS = [
    (101, 1, date(2017, 1, 1), date(2017, 4, 1), 76, "NA", "2017-03-20"),
    (102, 1, date(2018, 2, 2), date(2019, 2, 2), 304, "20", "NA"),
    (103, 2, date(2017, 6, 1), date(2017, 6, 1), 25, "NA", None),
    (104, 2, date(2018, 12, 1), date(2019, 6, 1), 152, "NA", "NA"),
    (105, 3, date(2018, 2, 3), date(2018, 8, 2), 329, "NA", "NA"),
    (106, 5, date(2016, 2, 2), date(2017, 2, 2), 304, "NA", "NA"),
]
COMPLAINTS = [
    (1, 1, datetime(2017, 2, 1)),
    (2, 1, datetime(2017, 2, 11)),
    (3, 2, datetime(2017, 6, 1)),
    (4, 2, datetime(2017, 6, 1)),
    (5, 6, datetime(2018, 2, 2, 23, 59, 59)),
]
SUBSCRIPTION_BASE_COLUMNS = "subscription_id customer_id start_date end_date"
RAW_TABLES = {
    "customers": ("customer_id region street_id", CUSTOMERS),
    "subscriptions": (
        f"{SUBSCRIPTION_BASE_COLUMNS} meals_regular meals_exceptional renewal_date",
        SUBSCRIPTIONS,
    ),
    "complaints": ("complaint_id customer_id complaint_date", COMPLAINTS),
}


@pytest.fixture(scope="module")
def tables(spark):
    return clean_customer_tables(
        {
            name: make_raw_table(
                spark, name, *[dict(zip(columns.split(), row)) for row in values]
            )
            for name, (columns, values) in RAW_TABLES.items()
        }
    )


def test_cleaned_subscriptions(tables):
    columns = (
        "subscription_id",
        "meals_exceptional",
        "renewed",
        "duration_days",
        "meals_per_day",
    )
    assert rows(tables.subscriptions.select(*columns)) == [
        (101, 12, 1, 90, 76 / 90),
        (102, 20, 0, 365, 304 / 365),
        (103, None, 1, 0, 25.0),
        (104, 13, 0, 182, 152 / 182),
        (105, 17, 0, 180, 329 / 180),
        (106, 13, 0, 366, 304 / 366),
    ]


def test_base_table_includes_customers_from_all_source_tables(tables):
    base_df = snapshots.build_customer_base_table(tables, EXTRACT_DATE)
    flag_columns = ("inactive_now", "inactive_6m", "inactive_12m")
    assert len(base_df.columns) == 56
    assert rows(
        base_df.select("customer_id", "street_id", *flag_columns, "complaints_per_day")
    ) == [
        (1, 10, 1, 0, 0, 0.2),
        (2, 9, 0, 0, 0, 0.0),
        (3, 2, 1, 1, 0, 0.0),
        (4, 2, 0, 0, 0, 0.0),
        (5, 0, 1, 1, 1, 0.0),
        (6, 0, 0, 0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("as_of", "bounded", "labels"),
    [
        (TRAIN_DATE, False, {1: 0, 2: 0, 5: 1, 6: 0}),
        (TRAIN_DATE, True, {1: 0, 2: 1, 5: 1, 6: 0}),
        (VALIDATION_DATE, False, {1: 1, 2: 0, 3: 1, 5: 1, 6: 0}),
    ],
)
def test_snapshot_churn_labels(tables, as_of, bounded, labels):
    snapshot_df = snapshots.snapshot(tables, as_of, bounded)
    assert dict(rows(snapshot_df.select("customer_id", "churned"))) == labels


def test_snapshot_preserves_extra_customer_columns(tables):
    enriched_tables = tables._replace(
        customers=tables.customers.withColumn("channel", F.lit("web"))
    )
    channels_df = snapshots.snapshot(enriched_tables, TRAIN_DATE).select(
        "customer_id", "channel"
    )
    assert dict(rows(channels_df)) == {1: "web", 2: "web", 5: None, 6: None}


def test_out_of_time_split_rejects_duplicate_dates(tables):
    with pytest.raises(ValueError, match="day of its own"):
        snapshots.out_of_time_split(
            tables, {"train": TRAIN_DATE, "validation": TRAIN_DATE}
        )
