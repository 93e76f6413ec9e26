"""Check that jobs computing the same metric in different ways produce consistent results."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from listinglens import presets
from listinglens.plans.audits.any_region import (
    exposure_any_region,
    missed_any_region_absent,
)
from listinglens.plans.audits.diagnosis import ticket_diagnosis
from listinglens.plans.audits.district import missed_district, missed_district_absent
from listinglens.plans.audits.tickets import ticket_audit_batch
from listinglens.plans.exposure.scorecards import miss_false_alarms, shop_exposure_daily
from listinglens.plans.load.capacity import load_percentiles, peak_sliding_minute
from listinglens.plans.load.peaks import peak_rpm, peak_rps
from listinglens.sources.tables import read_table
from tests.builders import request, shop, collect_tuples
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(params=["sample", "odd"])
def tables(request, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "sample"
        else generate_edge_case_tables(tmp_path).path
    )


def collect_as_dict(df, *columns):
    return {
        row[:-1]: row[-1] for row in collect_tuples(df, *columns) if row[-1] is not None
    }


def test_rps_rpm_and_total_peaks_are_within_expected_bounds(spark, sample_dir):
    rps_peaks = collect_as_dict(peak_rps(spark, sample_dir))
    rpm_peaks = collect_as_dict(peak_rpm(spark, sample_dir))
    assert all(peak <= rpm_peaks[key] <= 60 * peak for key, peak in rps_peaks.items())
    for day in {day for day, _ in rpm_peaks}:
        service_peaks = [
            rpm_peaks.get((day, title), 0) for title in ("Market", "Courier", "")
        ]
        assert max(service_peaks) <= rpm_peaks[day, "Total"] <= sum(service_peaks)


def test_sliding_window_peak_is_bounded_by_tumbling_window_peaks(spark, sample_dir):
    tumbling_peaks = collect_as_dict(
        load_percentiles(spark, sample_dir), "day", "servicetype", "peak"
    )
    max_peak = max(tumbling_peaks.values())
    for row in peak_sliding_minute(spark, sample_dir).collect():
        assert (
            tumbling_peaks[row.day, row.servicetype]
            == row.clock_peak
            <= row.peak
            <= 2 * max_peak
        )


def test_snapshots_match_last_day_of_trends(spark, sample_dir):
    dashboard_df = presets.demand_dashboard_refresh(spark, sample_dir)
    last_day_df = dashboard_df.where(F.col("log_dt") == presets.AS_OF_DATE).dropna()
    for level in ("province", "district"):
        snapshot, trend = (
            collect_as_dict(
                last_day_df.where(F.col("report") == f"{kind}_{level}"),
                "label",
                "requests",
            )
            for kind in ("snapshot", "trend")
        )
        assert snapshot and snapshot == trend


def test_true_misses_match_not_shown_audit_rows(spark, sample_dir):
    form = replace(presets.FOUR_WEEK_FORM, owner_no=presets.FRANCHISE_OWNER_NO)
    columns = ("shop_no", "franchise_no", "local_ts", "page")
    not_shown_df = exposure_any_region(spark, sample_dir, form).where("shown = 'X'")
    misses_df = missed_any_region_absent(spark, sample_dir, form)
    assert Counter(collect_tuples(not_shown_df, *columns)) == Counter(
        collect_tuples(misses_df, *columns)
    )


def test_scorecards_sum_to_true_misses_when_no_requests_are_merged(spark, data):
    data.add("shops", map(shop, (5, 7, 9)))
    pages = [[7], [5, 7], [5, 5], [None], [9, 7, 3]]
    data.add(
        "request_log",
        [request(f"1{day} 12:00:00", page) for day, page in enumerate(pages)],
    )
    total_missed = F.sum(F.col("eligible_requests") - F.col("shown_requests"))
    scorecard_misses = collect_as_dict(
        shop_exposure_daily(spark, data.path).groupBy("shop_no").agg(total_missed)
    )
    true_misses = collect_as_dict(
        miss_false_alarms(spark, data.path), "shop_no", "true_misses"
    )
    assert scorecard_misses == true_misses == {("5",): 3, ("7",): 2, ("9",): 4}


@pytest.mark.parametrize("switches", [{}, {"full_list": True}, {"keep_empty": True}])
def test_false_alarm_counts_match_miss_report_row_counts(spark, tables, switches):
    form = replace(presets.FOUR_WEEK_FORM, **switches)
    alarms_df = miss_false_alarms(spark, tables, form)
    reports = {
        "reported_misses": missed_district,
        "true_misses": missed_district_absent,
    }
    for column, report in reports.items():
        row_counts = collect_as_dict(
            report(spark, tables, form).groupBy("shop_no").count()
        )
        assert row_counts and row_counts == collect_as_dict(
            alarms_df.where(F.col(column) > 0), "shop_no", column
        )


def test_diagnosis_gives_reason_if_and_only_if_audit_is_empty(spark, tables):
    diagnosis_pdf = ticket_diagnosis(spark, tables).toPandas()
    assert len(diagnosis_pdf) == read_table(spark, tables, "audit_tickets").count()
    audited_pdf = diagnosis_pdf[diagnosis_pdf.diagnosis.str.endswith("_shown")]
    audit_counts = dict(
        ticket_audit_batch(spark, tables).groupBy("ticket_id").count().collect()
    )
    assert (
        dict(zip(audited_pdf.ticket_id, audited_pdf.audited_requests)) == audit_counts
    )
