from datetime import date, datetime, timedelta

import pytest

from tests.support import evaluate_column_function
from tillworks.functions.dates import (
    epoch_seconds,
    exact_time,
    leading_day,
    parse_utc,
    second_text,
    to_utc_ntz,
    utc_to_local,
)
from tillworks.session import session_settings


@pytest.fixture(autouse=True, params=["UTC", "America/Sao_Paulo"])
def session_zone(request, spark):
    with session_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_leading_day_accepts_only_valid_gregorian_dates(spark):
    valid = [
        "0001-01-01",
        "1582-10-10 x",
        "2000-02-29T",
        "2018-11-04",
        "2024-01-011",
        "9999-12-31",
    ]
    invalid = [
        None,
        "",
        "0000-01-01",
        "1900-02-29",
        "2024-13-01",
        "2024-1-01",
        "2024-01",
        "+024-01-01",
        " 2024-01-01",
    ]
    assert evaluate_column_function(spark, leading_day, valid) == [
        date.fromisoformat(text[:10]) for text in valid
    ]
    assert evaluate_column_function(spark, leading_day, invalid) == [None] * len(
        invalid
    )


def test_exact_time_accepts_only_one_format(spark):
    valid = ["0001-01-01 00:00:00", "2018-11-04 00:30:00", "2024-02-29 23:59:59"]
    invalid_suffixes = [
        "",
        " 24:00:00",
        " 10:60:00",
        " 23:59:60",
        " 10:00:00.0",
        "T10:00:00",
        " 10:00:00\n",
        " 1:00:00",
    ]
    assert evaluate_column_function(spark, exact_time, valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    assert evaluate_column_function(
        spark, exact_time, [f"2024-01-01{suffix}" for suffix in invalid_suffixes]
    ) == [None] * len(invalid_suffixes)


def test_parse_utc_accepts_valid_dates_from_year_one(spark):
    texts = [
        "01-01-0001",
        "04-11-2018",
        "31-12-0000",
        "30-02-2024",
        "04-11-2018 ",
        None,
    ]
    timestamps = evaluate_column_function(
        spark, lambda text: to_utc_ntz(parse_utc(text, "dd-MM-yyyy")), texts
    )
    assert timestamps == [
        datetime(1, 1, 1),
        datetime(2018, 11, 4),
        None,
        None,
        None,
        None,
    ]


def test_ntz_timestamps_are_interpreted_as_utc(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2018, 11, 4, 0, 30, 1, 5),
    ]
    expected_seconds = [
        (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    ]
    assert (
        evaluate_column_function(spark, epoch_seconds, timestamps, "timestamp_ntz")
        == expected_seconds
    )
    assert evaluate_column_function(
        spark, second_text, timestamps, "timestamp_ntz"
    ) == [ts.isoformat(" ", "seconds") for ts in timestamps]


def test_utc_to_local_handles_dst_transition(spark):
    dst_boundary_times = [datetime(2024, 3, 10, 6, 59, 59, 7), datetime(2024, 3, 10, 7)]
    local_times = evaluate_column_function(
        spark,
        lambda ts: utc_to_local(ts, "America/New_York"),
        dst_boundary_times,
        "timestamp_ntz",
    )
    assert local_times == [
        datetime(2024, 3, 10, 1, 59, 59, 7),
        datetime(2024, 3, 10, 3),
    ]
