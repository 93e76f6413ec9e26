from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from listinglens.functions import times
from listinglens.periods import ALL_DAYS, DayRange, TimeWindow
from listinglens.plans.extracts.slices import requests_in_window
from tests.builders import at, jan, request, collect_tuples


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 45, 678000),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ],
    ids=["skipped by daylight saving", "before 1970"],
)
def test_truncation_and_formatting_ignore_session_time_zone(spark, moment):
    ts_col = times.time_literal(moment)
    result_df = spark.range(1).select(
        times.floor_time(ts_col, times.SECOND),
        times.floor_time(ts_col, times.HOUR),
        times.time_label(ts_col, times.MINUTE),
    )
    assert tuple(result_df.first()) == (
        moment.replace(microsecond=0),
        moment.replace(minute=0, second=0, microsecond=0),
        f"{moment:%Y-%m-%d %H:%M}",
    )


# Synthetic malformed timestamps that simulate typos.
INVALID_TIMES = [
    "2024-02-30 10:00:00",
    "2024-01-10 24:00:00",
    "2024-01-10 10:00:60",
    "2024-01-10 10:00:00.5",
    "2024-01-10T10:00:00",
    "2024-01-10 10:00:00\n",
    "2024-01-10",
    "",
]


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    parsed = F.transform(F.lit(INVALID_TIMES), times.parse_time)
    assert spark.range(1).select(parsed).first()[0] == [None] * len(INVALID_TIMES)


@pytest.mark.parametrize("text", INVALID_TIMES)
def test_time_window_rejects_invalid_timestamps(text):
    with pytest.raises(ValueError, match="not a valid time"):
        TimeWindow.parse(text, "2024-03-01 00:00:00")


def test_reversed_ranges_are_rejected():
    with pytest.raises(ValueError, match="after its end"):
        TimeWindow.parse("2024-01-10 10:00:00.001", " 2024-01-10 10:00:00 ")
    with pytest.raises(ValueError, match="ends before"):
        DayRange(jan(2), jan(1))


def test_parses_day_ranges():
    assert DayRange.parse("2024-01-10") == DayRange(jan(10), jan(10))
    assert DayRange.parse("..2024-02-01") == DayRange(None, date(2024, 2, 1))
    assert DayRange.parse("..") == ALL_DAYS


def test_overnight_window_is_inclusive_but_empty_with_hour_band(spark, data):
    timestamps = ["10 21:59:59.999", "10 22:00:00", "11 02:59:59", "11 02:59:59.001"]
    data.add("request_log", map(request, timestamps))
    window_args = (spark, data.path, "2024-01-10 22:00:00", "2024-01-11 02:59:59")

    assert collect_tuples(requests_in_window(*window_args), "local_ts") == [
        (at(ts),) for ts in timestamps[1:3]
    ]
    assert requests_in_window(*window_args, hour_band=True).isEmpty()
    utc_plus_8_df = requests_in_window(*window_args, utc_offset_hours=8)
    assert collect_tuples(utc_plus_8_df, "local_ts") == [
        (at("11 01:59:59"),),
        (at("11 01:59:59.001"),),
    ]
