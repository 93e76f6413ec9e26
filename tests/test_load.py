from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from listinglens.periods import ALL_DAYS, DayRange, local_today
from listinglens.plans.extracts.load_steps import frequent_types, types_by_volume
from listinglens.plans.load.backfill import report_backfill
from listinglens.plans.load.capacity import (
    load_spikes,
    peak_minute_sources,
    peak_sliding_minute,
)
from listinglens.plans.load.digests import digest_fields, digest_text
from listinglens.plans.load.peaks import peak_rpm, peak_rps, peak_rps_utc_day
from listinglens.plans.load.usage import usage_daily
from listinglens.plans.quality.checks import late_filing_profile
from listinglens.sources.journal import ProgressJournal
from tests.builders import (
    at,
    make_request_body,
    list_data_files,
    jan,
    request,
    collect_tuples,
)

SEARCH = {"logtype": "MarketSearchLog"}
COURIER = {"servicetype": "COURIER", "logtype": "CourierListingLog"}
JAN_10 = DayRange.single(jan(10))

BURST_REQUESTS = [
    *[request("10 12:00:00")] * 3,
    request("10 12:00:00.999", **COURIER),
    request("10 12:00:01"),
    *[request("10 12:00:01", **SEARCH)] * 2,
    *[request("10 12:00:01", **COURIER)] * 2,
    *[request("10 12:01:00", **COURIER)] * 4,
    request("10 13:00:00", logtype=None),
]


def test_peaks_are_computed_per_rollup_level_and_sorted_nulls_last(spark, data):
    data.add("request_log", BURST_REQUESTS)
    expected_peaks = [
        ("Courier", 4, 4),
        ("Courier Listing", 4, 4),
        ("Market", 3, 6),
        ("Market Listing", 3, 4),
        ("Market Search", 2, 2),
        ("Total", 5, 9),
        (None, 1, 1),
    ]
    assert collect_tuples(peak_rps(spark, data.path)) == [
        (jan(10), title, rps) for title, rps, _ in expected_peaks
    ]
    assert collect_tuples(peak_rpm(spark, data.path)) == [
        (jan(10), title, rpm) for title, _, rpm in expected_peaks
    ]


def test_utc_day_spans_two_partitions_and_sorts_descending(spark, data):
    in_range_rows = [
        request("11 08:59:59", **SEARCH),
        *[request("11 08:59:59", logtype=None)] * 2,
    ]
    data.add(
        "request_log", [request("10 08:59:59"), *in_range_rows, request("11 09:00:00")]
    )
    peaks_df = peak_rps_utc_day(spark, data.path, JAN_10)
    assert collect_tuples(peaks_df, "title", "peak") == [
        ("Total", 3),
        ("Market Search", 2),
        ("Market", 3),
    ]


def test_empty_day_returns_only_null_total(spark, data):
    assert collect_tuples(peak_rps(spark, data.path, JAN_10)) == [
        (jan(10), "Total", None)
    ]


def test_usage_is_filtered_by_date_range_and_sorted(spark, data):
    data.add(
        "request_log", [request("11 10:00:00"), *BURST_REQUESTS, request("12 10:00:00")]
    )
    assert collect_tuples(usage_daily(spark, data.path, DayRange(last=jan(11)))) == [
        (jan(10), "Courier Listing", 7),
        (jan(10), "Market Listing", 4),
        (jan(10), "Market Search", 2),
        (jan(11), "Market Listing", 1),
    ]


def test_digest_text_has_three_sections_with_thousands_separators(spark, data):
    data.add(
        "request_log",
        [request("10 12:00:00")] * 1_234 + [request("11 12:00:00", env="TEST")],
    )
    usage = " - Market Listing: 1,234"
    peaks = " - Market: 1,234\n - Market Listing: 1,234\n - Total: 1,234"
    assert dict(collect_tuples(digest_text(spark, data.path, ALL_DAYS))) == {
        jan(
            10
        ): f"\n[App Request]\n{usage}\n\n[Max(RPS)]\n{peaks}\n\n[Max(RPM)]\n{peaks}",
        jan(
            11
        ): "\n[App Request]\n\n[Max(RPS)]\n - Total: n/a\n\n[Max(RPM)]\n - Total: n/a",
    }


def test_digests_default_to_today_and_yesterday(spark, data):
    assert collect_tuples(digest_text(spark, data.path), "day") == [(local_today(),)]
    yesterday = local_today() - timedelta(days=1)
    assert collect_tuples(digest_fields(spark, data.path)) == [
        (yesterday, "Total", "n/a", "Total", "n/a")
    ]


def test_digest_rerun_overwrites_only_requested_partition(spark, data, out_dir):
    data.add("request_log", [request("10 12:00:00"), request("11 12:00:00")])
    digest_fields(spark, data.path, ALL_DAYS, out_dir)
    data.add("request_log", [request("10 12:00:00"), request("11 12:00:00")])

    assert collect_tuples(digest_fields(spark, data.path, JAN_10, out_dir), "day") == [
        (jan(10),)
    ]
    stored_df = spark.read.parquet(f"{out_dir}/digest_fields/report")
    assert dict(collect_tuples(stored_df, "day", "rps_values")) == {
        jan(10): "2\n2\n2",
        jan(11): "1\n1\n1",
    }


def test_failed_digest_writes_failure_record_and_no_report(spark, tmp_path, out_dir):
    with pytest.raises(AnalysisException):
        digest_text(spark, str(tmp_path / "nowhere"), JAN_10, out_dir)
    failure = spark.read.parquet(f"{out_dir}/digest_text/failures").first()
    assert "2024-01-10" in failure.subject and "nowhere" in failure.error
    assert not Path(out_dir, "digest_text", "report").exists()


def test_sliding_window_spans_midnight(spark, data):
    timestamps = [
        "10 23:59:10",
        "10 23:59:10.001",
        "10 23:59:50",
        "11 00:00:10",
        "11 00:00:10",
    ]
    data.add("request_log", map(request, timestamps))
    peaks_df = peak_sliding_minute(spark, data.path)
    assert sorted(collect_tuples(peaks_df, "peak", "peak_end", "clock_peak")) == [
        (3, at("10 23:59:50"), 3),
        (4, at("11 00:00:10"), 2),
    ]
    assert collect_tuples(
        peak_sliding_minute(spark, data.path, DayRange.single(jan(11))), "peak"
    ) == [(4,)]


def test_spike_spanning_midnight_is_reported_once(spark, data):
    counts = {"10 23:00:00": 2, "10 23:59:00": 3, "11 00:00:00": 9, "11 00:01:00": 2}
    data.add(
        "request_log",
        [request(ts) for ts, count in counts.items() for _ in range(count)],
    )
    expected_spike = (
        at("10 23:59:00"),
        datetime(2024, 1, 11),
        12,
        9,
        pytest.approx(2 / 60),
    )
    assert collect_tuples(load_spikes(spark, data.path)) == [expected_spike]
    assert collect_tuples(load_spikes(spark, data.path, JAN_10)) == [expected_spike]
    assert load_spikes(spark, data.path, DayRange.single(jan(11))).isEmpty()


def test_backfill_restart_reprocesses_only_unfinished_days(
    spark, data, out_dir, monkeypatch
):
    log_rows = [request(f"{day} 12:00:00") for day in (10, 11, 12)]
    data.add("request_log", log_rows)
    original_record = ProgressJournal.record

    def interrupt_on_jan_11(journal, steps, finished=True):
        if "2024-01-11" in steps:
            raise InterruptedError
        original_record(journal, steps, finished)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ProgressJournal, "record", interrupt_on_jan_11)
        report_backfill(spark, data.path, out_dir=out_dir, days_per_step=1)

    data.add("request_log", log_rows)
    report_df = report_backfill(spark, data.path, out_dir=out_dir)
    assert sorted(collect_tuples(report_df, "day", "requests")) == [
        (jan(10), 1),
        (jan(11), 2),
        (jan(12), 2),
    ]

    files_before = list_data_files(f"{out_dir}/request_counts/report/day=2024-01-12")
    report_df = report_backfill(spark, data.path, JAN_10, out_dir, redo=True)
    assert collect_tuples(report_df, "requests") == [(2,)] * 3
    assert files_before == list_data_files(
        f"{out_dir}/request_counts/report/day=2024-01-12"
    )


def test_log_types_are_sorted_by_day_volume_and_name_and_filtered_by_threshold(
    spark, data
):
    types_by_day = {"11": "AB", "10": "ABBCCCDD"}
    rows = [
        request(f"{day} 12:00:00", logtype=name)
        for day in types_by_day
        for name in types_by_day[day]
    ]
    data.add("request_log", rows)
    assert (
        "".join(row.logtype for row in types_by_volume(spark, data.path).collect())
        == "CBDAAB"
    )
    assert collect_tuples(frequent_types(spark, data.path, more_than=2)) == [
        (jan(10), "C", 3)
    ]


def test_peak_minute_is_broken_down_by_source(spark, data):
    burst_rows = [request("10 12:00:59.999")] * 5 + [
        request("10 12:00:00", **SEARCH)
    ] * 2
    late_row = request("10 12:00:30", request=make_request_body(1102), log_dt=jan(25))
    data.add("request_log", [*burst_rows, late_row, *[request("10 12:01:00")] * 8])
    assert sorted(
        collect_tuples(peak_minute_sources(spark, data.path, JAN_10, places=2))
    ) == [
        (jan(10), at("10 12:00:00"), 1, "1101", "MarketListingLog", 5, 5 / 8),
        (jan(10), at("10 12:00:00"), 2, "1101", "MarketSearchLog", 2, 2 / 8),
    ]


def test_ingestion_delays_are_grouped_by_event_date(spark, data):
    partitions = [
        {},
        {},
        {"log_dt": jan(11), "log_hour": 0},
        {"log_dt": jan(20)},
        {"log_hour": 24},
    ]
    data.add(
        "request_log", [request("10 23:59:59", **partition) for partition in partitions]
    )
    assert sorted(collect_tuples(late_filing_profile(spark, data.path, JAN_10))) == [
        (jan(10), 0, 2, 0.5),
        (jan(10), 1, 1, 0.75),
        (jan(10), 240, 1, 1.0),
    ]
