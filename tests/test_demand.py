from __future__ import annotations

from collections import Counter
from datetime import datetime, time, timedelta

from listinglens.periods import local_today
from listinglens.plans.demand import trends
from listinglens.sources.tables import read_tables
from listinglens.vocabulary import COURIER, COURIER_LISTING
from tests.builders import CODES, make_request_body, code, jan, request, collect_tuples
from tests.metrics import measuring


def test_trend_covers_fifteen_days_ending_today(spark, data):
    noon = datetime.combine(local_today(), time(12))
    data.add(
        "request_log",
        [request(noon - timedelta(days=days_ago)) for days_ago in (-1, 0, 14, 15)],
    )
    expected = [(local_today() - timedelta(days=14),), (local_today(),)]
    assert (
        collect_tuples(trends.trend_type_market(spark, data.path), "log_dt") == expected
    )


def test_trends_sort_by_day_then_volume_and_duplicate_codes_fan_out(spark, data):
    data.add("codes", [CODES[-1]])
    pizza_fields = {"request": make_request_body(category=2)}
    data.add(
        "request_log",
        [
            request("20 12:00:00"),
            request("20 12:00:00", **pizza_fields),
            request("19 12:00:00"),
        ],
    )
    assert collect_tuples(trends.trend_category(spark, data.path, jan(20))) == [
        (jan(19), "Noodles", 1),
        (jan(20), "Pizza", 2),
        (jan(20), "Noodles", 1),
    ]


def test_text_scan_skips_quoted_codes_and_json_parsing_skips_truncated_bodies(
    spark, data
):
    # The truncated body is synthetic test data.
    bodies = [make_request_body(category="1"), make_request_body(category=2)[:-5]]
    data.add("request_log", [request("20 12:00:00", request=body) for body in bodies])
    scanned_df = trends.trend_category(spark, data.path, jan(20))
    parsed_df = trends.trend_category(spark, data.path, jan(20), parse_json=True)
    assert collect_tuples(scanned_df, "category_nm") == [("Pizza",)]
    assert collect_tuples(parsed_df, "category_nm") == [("Noodles",)]


def test_regional_reports_reuse_joins_with_null_names_and_duplicate_codes(spark, data):
    null_name_codes = [
        code("B0006", "20", None, ref_9="Y"),
        code("B0007", "210", None, ref_1="20"),
        code("B0008", "2101", None, ref_1="20", ref_2="210"),
    ]
    data.add("codes", [*null_name_codes, CODES[0], CODES[3]])
    data.add(
        "request_log",
        [
            request(f"{day} 12:00:00", request=body, **overrides)
            for day in ("05", "06", "12", "13", "20", "20")
            for body in (
                make_request_body(),
                make_request_body(1201),
                make_request_body(2101),
                make_request_body(9999),
                make_request_body(category=None),
                None,
            )
            for overrides in ({}, {"servicetype": COURIER, "logtype": COURIER_LISTING})
        ],
    )
    log_df, codes_df = read_tables(spark, data.path, "request_log", "codes")
    reports = trends.build_demand_reports(log_df, codes_df, jan(20))
    for name in (
        "trend_province",
        "snapshot_province",
        "trend_district",
        "snapshot_district",
    ):
        with measuring(spark) as metrics:
            actual_rows = Counter(collect_tuples(reports[name][0]))
        assert actual_rows == Counter(
            collect_tuples(getattr(trends, name)(spark, data.path, jan(20)))
        )
        assert any(None in row for row in actual_rows) and metrics.rows_read == 0


def test_dashboard_rerun_overwrites_partition_when_report_becomes_empty(
    spark, data, out_dir
):
    data.add("request_log", [request("19 12:00:00"), request("20 12:00:00")])

    def refresh_dashboard(day, **province_filter):
        dashboard_df = trends.demand_dashboard_refresh(
            spark, data.path, jan(day), out_dir=out_dir, **province_filter
        )
        return {report for (report,) in collect_tuples(dashboard_df, "report")}

    refresh_dashboard(19, province_nm="Avrelia")
    reports_with_province = refresh_dashboard(20, province_cd="10")
    assert reports_with_province - refresh_dashboard(20) == {
        "trend_category_in_province"
    }

    stored_df = spark.read.parquet(f"{out_dir}/demand_dashboard").filter("requests > 0")
    assert collect_tuples(
        stored_df.filter("report = 'trend_category_in_province'"), "as_of"
    ) == [(jan(19),)]
