"""Test jobs against hand-computed results for synthetic data with ties, nulls and boundary cases."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.cleaning import clean_subscriptions
from lapsewatch.operators.profiles import build_duration_profile
from lapsewatch.plans import changes, ingestion, profiles, retention, snapshots
from tests.support import make_raw_table, rows, write_tables

day = date.fromisoformat
time = datetime.fromisoformat


def term(key, customer_id, start, end, **more):
    date_fields = {"start_date": start and day(start), "end_date": end and day(end)}
    return {"subscription_id": key, "customer_id": customer_id, **date_fields, **more}


def make_complaint(key, customer_id, event_time, **more):
    date_fields = {"complaint_date": event_time and time(event_time)}
    return {"complaint_id": key, "customer_id": customer_id, **date_fields, **more}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


# Customer 1 is active in October and December, 2 from October to November, and 3 from January on.
MONTH_BOUNDARY_SUBSCRIPTIONS = [
    term(1, 1, "2018-10-01", "2018-10-31"),
    *[term(2, 1, "2018-12-31", "2018-12-31")] * 2,
    term(3, 2, "2018-10-31", "2018-11-01"),
    term(4, 3, "2019-01-31", "2019-05-01"),
    term(5, 4, "2018-12-02", "2018-12-01"),
    term(6, None, "2018-01-01", "2018-12-01"),
]


def test_archive_cutoff_includes_entire_as_of_date(run):
    result_df = run(
        ingestion.archive_facts_as_of,
        subscriptions=[
            *[term(1, 1, "2018-07-31", None)] * 2,
            term(2, None, "2018-07-01", None),
            term(3, 2, "2018-08-02", None),
            term(4, 3, "2018-08-03", None),
            term(5, 3, None, "2018-07-05"),
        ],
        complaints=[
            make_complaint(1, 1, "2018-08-02 23:59:59"),
            make_complaint(2, 2, "2018-08-03"),
        ],
    )
    assert rows(result_df) == [
        ("complaints", day("2018-08-01"), 1, 1, day("2018-08-02")),
        ("subscriptions", day("2018-07-01"), 3, 1, day("2018-07-31")),
        ("subscriptions", day("2018-08-01"), 1, 1, day("2018-08-02")),
    ]


def test_spells_merge_adjacent_subscriptions_and_split_on_one_day_gap(run):
    subscriptions = [
        *[term(1, 1, "2018-01-01", "2018-01-10")] * 2,
        term(2, 1, "2018-01-03", "2018-01-04"),
        term(3, 1, "2018-01-11", "2018-01-15"),
        term(4, 1, "2018-01-17", "2018-01-17"),
        term(5, 1, "2018-01-16", None),
    ]
    assert rows(run(profiles.subscription_spells, subscriptions=subscriptions)) == [
        (1, 1, day("2018-01-01"), day("2018-01-15"), 15, 3, None),
        (1, 2, day("2018-01-17"), day("2018-01-17"), 1, 1, 1),
    ]


def test_complaint_matches_latest_active_subscription(run):
    result_df = run(
        profiles.complaint_subscription_match,
        subscriptions=[
            term(1, 1, "2018-01-01", "2018-03-31"),
            term(2, 1, "2018-02-01", "2018-02-20"),
            *[term(3, 1, "2018-02-01", "2018-02-10")] * 2,
        ],
        complaints=[
            make_complaint(1, 1, "2018-02-10 23:59:59"),
            *[make_complaint(2, 1, "2018-02-21")] * 2,
            make_complaint(3, 1, "2018-04-01"),
            make_complaint(4, 1, None),
            make_complaint(5, None, "2018-02-05"),
        ],
    )
    assert rows(result_df) == [
        (1, 1, 3, 3, 0),
        (2, 1, 1, 1, 38),
        (3, 1, 0, None, None),
        (4, 1, 0, None, None),
        (5, None, 0, None, None),
    ]


def test_rolling_counts_exclude_complaints_exactly_30_days_old(run):
    timestamps = [
        "2018-03-01 12:00",
        "2018-03-01 12:00",
        "2018-03-31 06:00",
        "2018-03-31 12:00",
        None,
    ]
    complaints = [make_complaint(key, 1, ts) for key, ts in enumerate(timestamps)] * 2
    result_df = run(profiles.rolling_complaint_counts, complaints=complaints)
    assert [row[3:] for row in rows(result_df)] == [
        (2, None),
        (2, None),
        (3, 29.75),
        (2, 0.25),
    ]


def test_subscriber_flows_distinguish_new_and_returning_customers(run):
    assert rows(
        run(
            retention.monthly_subscriber_flows,
            subscriptions=MONTH_BOUNDARY_SUBSCRIPTIONS,
        )
    ) == [
        (day("2018-10-01"), 2, 2, 0, 0),
        (day("2018-11-01"), 1, 0, 0, 1),
        (day("2018-12-01"), 1, 0, 1, 1),
        (day("2019-01-01"), 1, 1, 0, 1),
    ]


def test_cohort_retention_includes_returning_customers_and_empty_months(run):
    assert rows(
        run(retention.cohort_retention, subscriptions=MONTH_BOUNDARY_SUBSCRIPTIONS)
    ) == [
        (day("2018-10-01"), 0, 2, 2, 1.0),
        (day("2018-10-01"), 1, 2, 1, 0.5),
        (day("2018-10-01"), 2, 2, 1, 0.5),
        (day("2018-10-01"), 3, 2, 0, 0.0),
        (day("2019-01-01"), 0, 1, 1, 1.0),
    ]


def test_survival_curve_censors_active_customers(run):
    subscriptions = [
        term(1, 1, "2019-01-23", "2019-02-02"),
        term(2, 2, "2019-01-23", "2019-02-03"),
        term(3, 3, "2018-01-01", "2018-01-02"),
        term(4, 3, "2018-01-20", "2018-01-21"),
        term(5, 4, "2019-01-03", "2020-01-01"),
        term(6, 1, "2019-02-03", "2020-01-01"),
    ]
    assert rows(
        run(retention.customer_survival_curve, subscriptions=subscriptions)
    ) == [
        (None, 10, 4, 1, 1, pytest.approx(3 / 4)),
        (None, 20, 2, 1, 0, pytest.approx(3 / 8)),
        (None, 30, 1, 0, 1, pytest.approx(3 / 8)),
    ]


def test_win_back_rates_count_lapses_only_after_horizon_elapses(run):
    subscriptions = [
        term(1, 1, "2018-09-01", "2018-10-01"),
        term(2, 1, "2018-10-31", "2019-06-01"),
        term(3, 2, "2018-09-01", "2018-10-01"),
        term(4, 2, "2018-11-01", "2019-01-04"),
        term(5, 3, "2018-09-01", "2019-01-03"),
    ]
    assert rows(run(retention.win_back_rates, subscriptions=subscriptions)) == [
        (day("2018-10-01"), 30, 2, 1, 0.5),
        (day("2018-10-01"), 90, 2, 2, 1.0),
        (day("2019-01-01"), 30, 1, 0, 0.0),
    ]


def test_earned_revenue_is_prorated_daily(run):
    subscriptions = [
        *[term(1, None, "2018-01-31", "2018-02-03", total_price="100", meals_regular=8)]
        * 2,
        term(2, 1, "2018-02-28", "2018-02-28", total_price="NA", meals_regular=5),
        term(3, 1, "2018-02-02", "2018-02-01", total_price="7"),
    ]
    assert rows(run(retention.monthly_earned_revenue, subscriptions=subscriptions)) == [
        (day("2018-01-01"), None, 1, 25.0, 2.0),
        (day("2018-02-01"), None, 2, 75.0, 11.0),
    ]


def test_version_history_orders_by_update_time_and_leaves_gap_after_delete(run):
    update_ts, delete_ts, insert_ts = (time(f"2019-02-0{n}") for n in (5, 6, 7))
    change_feed = [
        (insert_ts, "insert", 40),
        (update_ts, "update", 20),
        (update_ts, "update", 30),
    ]
    change_feed += [(delete_ts, "delete", None)]
    updates = [
        term(
            1,
            customer_id,
            None,
            None,
            update_id=key,
            updated_at=ts,
            change_kind=change_kind,
        )
        for key, (ts, change_kind, customer_id) in enumerate(change_feed)
    ]
    history_df = run(
        changes.subscription_version_history,
        subscriptions=[term(1, 10, None, None)] * 2,
        subscription_updates=updates * 2,
    )
    assert [row[:5] for row in rows(history_df)] == [
        (1, 1, None, update_ts, 10),
        (1, 2, update_ts, delete_ts, 30),
        (1, 3, insert_ts, None, 40),
    ]


def test_rows_loaded_after_snapshot_date_count_as_late_arrivals(run):
    on_time = {"loaded_on": day("2018-02-02")}
    late = {"loaded_on": day("2018-02-03")}
    result_df = run(
        snapshots.snapshot_late_arrivals,
        subscriptions=[
            term(1, 1, "2017-01-01", "2018-02-02", **on_time),
            term(2, 1, "2018-02-02", "2018-03-01", **late),
            term(3, 2, "2018-01-01", "2018-03-01"),
        ],
        complaints=[
            make_complaint(1, 3, "2018-02-02 23:00", **late),
            make_complaint(2, None, "2018-01-01"),
        ],
    )
    assert rows(result_df) == [
        ("train", 4, 2, 3, 2, 1, 1),
        ("validation", 4, 0, 3, 0, 0, 0),
    ]


def test_historical_snapshot_uses_point_in_time_features_and_current_labels(run):
    def make_revision(revision_id, replaced_at, version):
        return {"revision_id": revision_id, "replaced_at": time(replaced_at), **version}

    result_df = run(
        snapshots.snapshot_as_then_known,
        subscriptions=[
            *[term(1, 1, "2018-01-01", "2018-12-01")] * 2,
            term(2, 2, "2018-01-01", "2018-12-01", loaded_on=day("2018-02-03")),
        ],
        subscription_revisions=[
            make_revision(
                1, "2018-02-02 23:59:59", term(1, 1, "2018-01-01", "2018-01-10")
            ),
            make_revision(2, "2018-02-03", term(1, 1, "2018-01-01", "2018-01-20")),
            make_revision(3, "2018-02-03", term(1, 1, "2018-01-01", "2018-01-30")),
            make_revision(4, "2018-05-01", term(3, 3, "2018-01-01", "2019-12-01")),
        ],
    )
    actual_df = result_df.select(
        "as_of", "customer_id", "subscription_count", "last_end", "churned"
    )
    assert rows(actual_df) == [
        (day("2018-02-02"), 1, 1, day("2018-01-20"), 0),
        (day("2018-02-02"), 3, 1, day("2019-12-01"), 1),
        (day("2018-08-02"), 1, 1, day("2018-12-01"), 1),
        (day("2018-08-02"), 2, 1, day("2018-12-01"), 1),
    ]


def test_timestamps_yield_fractional_durations_across_dst_transition(spark):
    raw_df = make_raw_table(
        spark,
        "subscriptions",
        term(1, 1, "2018-03-10", "2018-03-11", meals_regular=10),
        term(2, 1, "2018-03-12", "2018-03-12", meals_regular=3),
    )
    end_ts = F.col("end_date").cast("timestamp_ntz") + F.lit(timedelta(hours=6))
    cleaned_df = clean_subscriptions(raw_df.withColumn("end_date", end_ts))
    (profile,) = rows(build_duration_profile(cleaned_df, day("2018-03-12")))
    assert profile[2:] == (time("2018-03-12 06:00"), 2.25, 1.5, 0.75, 10.0, 0)
