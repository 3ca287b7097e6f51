"""Tests for column expressions and missing-value operators."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.functions import aggregates, parsing, temporal
from lapsewatch.operators import missing
from lapsewatch.sources.tables import create_local_dataframe
from tests.support import rows


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [result for _, result in rows(df.select("place", column_fn(F.col("value"))))]


def test_parses_integers(spark):
    cases = {" 12 ": 12, "+3": 3, "-0": 0, "2147483647": 2147483647, "\t4\n": 4}
    cases |= dict.fromkeys(
        ["2147483648", "3.5", "3.", "1e2", "NA", "", "٣", "1 2", None]
    )
    assert apply_to_values(spark, parsing.whole_number, cases) == list(cases.values())


def test_parses_amounts(spark):
    valid_cases = {
        "0.005": "0.01",
        "-0.015": "-0.02",
        "1e2": "100",
        " .5 ": "0.5",
        "1e-400": "0",
    }
    valid_cases |= {
        "1e-10000": "0",
        "0e50": "0",
        "-7e-99999999999": "0",
        "5e-0000000003": "0.01",
    }
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    cases |= dict.fromkeys(
        ["12,50", "NaN", "1e16", "1e999999999", "1d", ".", "", "١٢", None]
    )
    assert apply_to_values(spark, parsing.amount, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789015.-+ ,", max_size=20), min_size=50, max_size=200))
def test_amount_parsing_matches_python_decimal(spark, texts):
    def parse_with_decimal(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", text):
            return None
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if abs(value) < 10**16 else None

    assert apply_to_values(spark, parsing.amount, texts) == [
        parse_with_decimal(text) for text in texts
    ]


def test_parses_only_valid_timestamps(spark):
    cases = {"2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30)}
    cases |= dict.fromkeys(["2019-02-29 00:00:00", "2019-02-03", "2019-02-03T10:00:00"])
    assert apply_to_values(spark, parsing.wall_clock_time, cases) == list(
        cases.values()
    )


def test_presence_flag_treats_only_exact_token_as_missing(spark):
    values = ["NA", "na", "2018-01-01", None]
    assert apply_to_values(spark, parsing.presence_flag, values) == [0, 1, 1, 1]
    assert apply_to_values(
        spark, lambda value: parsing.presence_flag(value, None), values
    ) == [1, 1, 1, 0]


@pytest.mark.parametrize("day", ["1969-12-31", "2018-03-11", "2018-11-04"])
def test_epoch_days_round_trip_preserves_every_second(spark, day):
    timestamp = F.expr(
        f"TIMESTAMP_NTZ '{day} 00:00:00' + make_dt_interval(0, 0, 0, id)"
    )
    restored = temporal.from_epoch_days(temporal.to_epoch_days(timestamp))
    assert (
        spark.range(temporal.SECONDS_PER_DAY)
        .where(~restored.eqNullSafe(timestamp))
        .isEmpty()
    )


def test_epoch_seconds_floors_fractions_and_epoch_micros_preserves_them(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert apply_to_values(
        spark, temporal.epoch_seconds, timestamps, "timestamp_ntz"
    ) == [1, -1]
    assert apply_to_values(
        spark, temporal.epoch_micros, timestamps, "timestamp_ntz"
    ) == [1_999_999, -500_000]


@pytest.mark.parametrize("months", [-13, -6, 0, 1, 6])
def test_add_months_matches_spark(spark, months):
    days = [date(2018, 8, 31), date(2020, 2, 29), date(2019, 12, 2), date(2019, 8, 30)]
    expected = apply_to_values(
        spark, lambda day: F.add_months(day, months), days, "date"
    )
    assert [temporal.add_months(day, months) for day in days] == expected


def test_end_date_on_cutoff_or_null_is_inactive(spark):
    end_dates = [
        date(2019, 2, 3),
        date(2019, 2, 2),
        date(2018, 8, 2),
        date(2018, 2, 2),
        None,
    ]

    def build_flags(last_end_date):
        return F.array(
            *temporal.inactivity_flags(last_end_date, F.lit(date(2019, 2, 2))).values()
        )

    expected = [[0, 0, 0], [1, 0, 0], [1, 1, 0], [1, 1, 1], [1, 1, 1]]
    assert apply_to_values(spark, build_flags, end_dates, "date") == expected


def test_event_rate_per_period(spark):
    days_by_key = {"spread": [1, 11], "single": [1], "same day": [4, 4]}
    events = [
        (key, date(2018, 1, day)) for key, days in days_by_key.items() for day in days
    ]
    rate = F.expr(aggregates.event_rate("key", "day", period_days=30))
    rates_df = (
        create_local_dataframe(spark, events, "key string, day date")
        .groupBy("key")
        .agg(rate)
    )
    assert dict(rows(rates_df)) == {"spread": 6.0, "single": 0.0, "same day": None}


def test_null_is_treated_as_missing_in_typed_input(spark):
    typed_df = create_local_dataframe(
        spark, [(76, None), (76, 5), (76, 6), (10, None)], "size int, extra int"
    )
    replaced_df = missing.replace_missing_codes(typed_df, ["extra"], token=None)
    lookup_imputed_df = missing.impute_by_lookup(
        typed_df, "extra", "size", {76: 12}, token=None
    )
    mean_imputed_df = missing.impute_group_mean(typed_df, "extra", "size", token=None)
    assert rows(replaced_df) == [(10, 0), (76, 0), (76, 5), (76, 6)]
    assert rows(lookup_imputed_df) == [(10, None), (76, 5), (76, 6), (76, 12)]
    assert rows(mean_imputed_df) == [
        (10, None, False),
        (76, 5, False),
        (76, 6, False),
        (76, 6, True),
    ]


def test_zero_fill_skips_string_date_and_excluded_columns(spark):
    df = create_local_dataframe(
        spark,
        [(None, float("nan"), None, None, None)],
        "a int, b double, c string, d date, e int",
    )
    assert rows(missing.fill_null_numeric(df, exclude=["e"])) == [
        (0, 0.0, None, None, None)
    ]
