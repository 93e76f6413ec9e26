from __future__ import annotations

import csv
from dataclasses import replace

import pytest

from listinglens.periods import DayRange
from listinglens.plans.audits import (
    any_region,
    detail,
    diagnosis,
    district,
    neighborhood,
    tickets,
)
from listinglens.plans.audits.forms import AuditForm, PlacePatterns, ShopPatterns
from listinglens.plans.extracts import audit_steps, load_steps, slices
from tests.builders import (
    DataFolder,
    at,
    make_request_body,
    code,
    list_data_files,
    element,
    jan,
    request,
    shop,
    make_ticket,
    collect_tuples,
)

FORM = AuditForm("2024-01-10 00:00:00", "2024-01-10 23:59:59")
RESULT_SHOP_LISTS = [[7], [5, 7, 9], [5, 9], [7, 5, 7], [None], [], None]


@pytest.fixture
def seven_lists(data):
    """Write shop 7 and one request per RESULT_SHOP_LISTS entry, with entry n logged at second n."""
    data.add("shops", [shop(7)])
    data.add(
        "request_log",
        [request(f"10 12:00:0{n}", ids) for n, ids in enumerate(RESULT_SHOP_LISTS)][
            ::-1
        ],
    )
    return data.path


def seconds(df):
    return [timestamp.second for (timestamp,) in collect_tuples(df, "local_ts")]


def test_shop_listed_twice_uses_last_rank(spark, seven_lists):
    audit_df = district.exposure_district(spark, seven_lists, FORM)
    assert collect_tuples(audit_df, "shown", "rank", "detail") == [
        ("O", 1, element(7)),
        ("O", 2, element(7)),
        ("X", -99, None),
        ("O", 3, element(7)),
        ("X", -99, None),
    ]


def test_missed_report_flags_superset_of_absent_report(spark, seven_lists):
    assert seconds(district.missed_district(spark, seven_lists, FORM)) == [1, 2, 3, 4]
    assert seconds(district.missed_district_absent(spark, seven_lists, FORM)) == [2, 4]


def test_keep_empty_counts_requests_without_results_as_misses(spark, seven_lists):
    form = replace(FORM, keep_empty=True)
    assert seconds(district.missed_district_absent(spark, seven_lists, form)) == [
        2,
        4,
        5,
        6,
    ]
    assert seconds(district.missed_district(spark, seven_lists, form)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_details_are_sorted_by_rank_then_time(spark, seven_lists):
    rows = detail.exposure_detail(
        spark, seven_lists, replace(FORM, full_list=True)
    ).collect()
    actual = [(row["rank"], row.local_ts.second, len(row.results)) for row in rows]
    assert actual == [(1, 0, 1), (1, 3, 3), (2, 1, 3), (3, 3, 3)]


def test_detail_category_filter_applies_to_both_request_and_shop(spark, data):
    data.add("shops", [shop(12), shop(120, ct_cd="2"), shop(5)])
    result_shops = [5, element(12, "PLUS"), 120]
    bodies = [make_request_body(category=1), make_request_body(category=2)]
    data.add(
        "request_log",
        [request("10 12:00:00", result_shops, request=body) for body in bodies],
    )

    def collect_details(**filters):
        detail_df = detail.exposure_detail(
            spark, data.path, replace(FORM, shop_pattern="12", **filters)
        )
        return sorted(
            collect_tuples(
                detail_df, "shop_no", "request_category_cd", "ad_kind", "shop_score"
            )
        )

    assert len(collect_details()) == 4
    assert collect_details(category_cd="1") == [("12", "1", "PLUS", "50.5")]


@pytest.mark.parametrize(
    "audit",
    [
        any_region.exposure_any_region,
        any_region.missed_any_region,
        any_region.missed_any_region_absent,
    ],
)
def test_any_region_audits_sort_by_time_region_and_offset(spark, data, audit):
    sort_keys = [
        ("00", 1201, 0),
        ("01", 1101, 5),
        ("01", 1101, 10),
        ("01", 1102, 0),
        ("01", 1201, 0),
    ]
    rows = [
        request(
            f"10 12:00:{second}",
            [index + 1],
            request=make_request_body(neighborhood_cd, 1, offset),
        )
        for index, (second, neighborhood_cd, offset) in enumerate(sort_keys)
    ]
    data.add("shops", [shop(7)])
    data.add(
        "request_log", [row | {"logtype": "CourierListingLog"} for row in rows[::-1]]
    )
    form = replace(FORM, logtype="CourierListingLog", owner_no="900", full_list=True)

    expected = [(row["resultshops"],) for row in rows]
    assert collect_tuples(audit(spark, data.path, form), "results") == expected
    old_town_df = audit(spark, data.path, replace(form, neighborhood_nm="Old Town"))
    assert collect_tuples(old_town_df, "results") == [expected[3]]


def test_duplicate_requests_are_merged_unless_full_list_is_set(spark, data):
    data.add("shops", [shop(7)])
    data.add("request_log", [request("10 12:00:00", ids) for ids in ([7], [5], [5])])
    assert collect_tuples(
        district.exposure_district(spark, data.path, FORM), "shown"
    ) == [("O",)]
    full_list_df = district.exposure_district(
        spark, data.path, replace(FORM, full_list=True)
    )
    assert sorted(collect_tuples(full_list_df, "shown", "results")) == [
        ("O", [element(7)]),
        ("X", [element(5)]),
    ]


def test_audits_sort_by_shop_then_numeric_offset(spark, data):
    data.add("shops", [shop(7), shop(10)])
    offsets = ["next", 100, 25]
    data.add(
        "request_log",
        [
            request("10 12:00:00", [7], request=make_request_body(offset=o))
            for o in offsets
        ],
    )
    pages = [
        '{"from":25,"size":25}',
        '{"from":100,"size":25}',
        '{"from":"next","size":25}',
    ]
    audit_df = district.exposure_district(spark, data.path, FORM)
    assert collect_tuples(audit_df, "shop_no", "page") == [
        (shop_no, page) for shop_no in ("10", "7") for page in pages
    ]
    assert collect_tuples(slices.pages_by_offset(spark, data.path)) == [
        (page, 1) for page in pages
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"shop_no": " 12 "}, {("12", "1101"), ("12", "1102")}),
        ({"shop_no": " "}, set()),
        (
            {"shop_pattern": "12", "neighborhood_nm": "Old Town"},
            {("12", "1102"), ("3120", "1102")},
        ),
        ({"owner_no": "901", "neighborhood_cd": "1101"}, {("3120", "1101")}),
        ({"category_nm": "Pizza"}, {("5", "1101")}),
        (
            {"env": "TEST", "logtype": "CourierListingLog", "category_cd": "2"},
            {("5", "1102")},
        ),
    ],
)
def test_form_filters(spark, data, filters, expected):
    data.add("shops", [shop(12), shop(3120, shop_owner_no="901"), shop(5, ct_cd="2")])
    rows = [
        request("10 12:00:00", [1], request=body)
        for body in (
            make_request_body(),
            make_request_body(1102),
            make_request_body(1101, 2),
        )
    ]
    test_env_row = request(
        "10 12:00:00",
        [1],
        request=make_request_body(1102, 2),
        env="TEST",
        logtype="CourierListingLog",
    )
    data.add("request_log", [*rows, test_env_row])
    audit_df = district.exposure_district(spark, data.path, replace(FORM, **filters))
    assert set(collect_tuples(audit_df, "shop_no", "neighborhood_cd")) == expected


def test_region_maps_keep_higher_level_on_duplicate_name(spark, data):
    data.add(
        "codes",
        [
            code("B0007", "130", "Avrelia"),
            code("B0008", "1301", None, ref_1="10", ref_2="130"),
        ],
    )
    data.add("shops", [shop(7, rgn2_cd=None), shop(8)])
    franchise_fields = {
        "logtype": "MarketFranchiseListingLog",
        "request": make_request_body(1301),
    }
    data.add("request_log", [request("10 12:00:00", [7], **franchise_fields)])
    audit_df = any_region.exposure_any_region(
        spark, data.path, replace(FORM, shop_no="7")
    )
    shop_region = {"province": "10", "district": None, "neighborhood": "1101"}
    assert collect_tuples(audit_df, "shop_region", "user_region") == [
        (shop_region, {"Avrelia": "10"})
    ]


def test_any_region_audit_requires_owner_or_shop(spark, data):
    with pytest.raises(ValueError, match="needs an owner_no or a shop_no"):
        any_region.missed_any_region(spark, data.path, FORM)


def test_patterns_match_substrings_and_drop_nulls_even_when_empty(spark, data):
    data.add(
        "shops",
        [shop(12), shop(3120), shop(123, shop_nm=None), shop(5), shop(512, ct_cd="2")],
    )
    data.add(
        "legacy_log",
        [
            request("10 12:00:00", ["3120", " 12"], request=make_request_body(1101, c))
            for c in (1, 2)
        ],
    )
    patterns = (ShopPatterns(shop_no=" 12 "), PlacePatterns(category_nm="^N"))
    audit_df = neighborhood.exposure_neighborhood(
        spark, data.path, FORM.start, FORM.end, *patterns
    )
    assert collect_tuples(audit_df, "shop_no", "shown") == [("12", "X"), ("3120", "O")]


def test_invalid_pattern_error_includes_field_name(spark, data):
    with pytest.raises(ValueError, match=r"shop_nm pattern '\(Kitchen'"):
        detail.shop_pattern_exposure(spark, data.path, ShopPatterns(shop_nm="(Kitchen"))


def test_csv_export_is_sorted_across_files_and_round_trips(
    spark, data, out_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = [
        None,
        "",
        " ",
        '""',
        '"',
        "\\",
        "\\N",
        "a,b",
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\t식당 🍜 ",
    ]
    data.add(
        "shops", [shop(10 + index, shop_nm=name) for index, name in enumerate(names)]
    )
    timestamps = ["10 12:00:00.001", "10 12:00:00.120"]
    data.add(
        "request_log", [request(ts, range(10, 10 + len(names))) for ts in timestamps]
    )

    export_df = detail.audit_export_sorted(spark, data.path, out_dir=out_dir).orderBy(
        "line_no"
    )
    assert collect_tuples(export_df, "shop_nm", "local_ts") == [
        (name, at(ts)) for name in names for ts in timestamps
    ]

    files = sorted(list_data_files(out_dir))
    line_numbers = []
    for path in files:
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == [
            "번호",
            "업소번호",
            "업소명",
            "요청시간",
            "요청페이지",
            "순위",
        ]
        line_numbers += [int(row[0]) for row in rows]
    assert len(files) > 1 and line_numbers == list(range(1, 2 * len(names) + 1))


def test_support_extract_uses_localized_column_names(spark, seven_lists):
    extract_df = audit_steps.shown_shops_for_support(spark, seven_lists)
    assert sorted(collect_tuples(extract_df, "업소번호", "순위")) == [
        ("7", 1),
        ("7", 1),
        ("7", 2),
        ("7", 3),
    ]


def test_nulls_sort_last(spark, data):
    data.add(
        "request_log",
        [request("10 12:00:00", env=env) for env in (None, "TEST", "RELEASE")],
    )
    traffic_types_df = load_steps.traffic_kinds(spark, data.path)
    assert collect_tuples(traffic_types_df, "env") == [("RELEASE",), ("TEST",), (None,)]


def test_ticket_rerun_overwrites_its_results_and_preserves_other_tickets(
    spark, tmp_path, out_dir
):
    def run_batch(name, ticket_rows):
        data = DataFolder(tmp_path / name)
        data.add("shops", [shop(7), shop(8)])
        data.add("request_log", [request("10 12:00:00", [7])])
        data.add("audit_tickets", ticket_rows)
        results_df = tickets.ticket_audit_batch(spark, data.path, out_dir=out_dir)
        rejected_df = spark.read.parquet(f"{out_dir}/ticket_audits/set_aside").dropna()
        reasons = collect_tuples(rejected_df, "ticket_id", "reason")
        return sorted(collect_tuples(results_df, "ticket_id", "shown")), reasons

    separate_day_fields = {"opened_at": at("20 12:00:00")}
    initial_tickets = [
        make_ticket(1, shop_no="7"),
        make_ticket(2, shop_no="7"),
        make_ticket(3),
        make_ticket(4, shop_no="7", **separate_day_fields),
    ]
    assert run_batch("first", initial_tickets) == (
        [(1, "O"), (2, "O"), (4, "O")],
        [(3, "no_shop")],
    )

    corrected_tickets = [
        make_ticket(2, shop_no="8"),
        make_ticket(3, shop_no="7"),
        make_ticket(4, "11 00:00:00", **separate_day_fields),
    ]
    assert run_batch("corrected", corrected_tickets) == (
        [(1, "O"), (2, "X"), (3, "O")],
        [(4, "reversed")],
    )


def test_tickets_are_filtered_by_local_open_date(spark, data):
    data.add(
        "audit_tickets",
        [
            make_ticket(n, opened_at=at(f"12 {hour}:00:00"))
            for n, hour in ((1, 14), (2, 15))
        ],
    )
    validated_df = tickets.ticket_form_check(spark, data.path, DayRange.single(jan(13)))
    assert collect_tuples(validated_df, "ticket_id") == [(2,)]


def test_ticket_diagnosis_returns_first_matching_reason(spark, data):
    inactive_shops = [
        shop(1, use_yn="N", shop_owner_no="800"),
        shop(2, block_yn="Y", shop_owner_no="800"),
    ]
    data.add("shops", [*inactive_shops, shop(3, ct_cd="99"), shop(5), shop(7), shop(9)])
    late_arriving_duplicate = request("10 12:00:00", [7], log_dt=jan(11))
    log_rows = [
        request("10 12:00:00", [7, 5]),
        request("10 13:00:00", [7]),
        late_arriving_duplicate,
    ]
    data.add("request_log", log_rows)
    cases = [
        ("bad_time", 0, {"shop_no": "7", "start": "10 25:00:00"}),
        ("reversed", 0, {"shop_no": "7", "end": "09 00:00:00"}),
        ("no_shop", 0, {}),
        ("unknown_shop", 0, {"shop_no": "4", "owner_no": "900"}),
        ("unknown_owner", 0, {"owner_no": " "}),
        ("other_owner", 0, {"shop_no": "7", "owner_no": "800"}),
        ("not_in_use", 0, {"shop_no": "1"}),
        ("blocked", 0, {"owner_no": "800"}),
        ("inactive_category", 0, {"shop_no": "3"}),
        ("other_category", 0, {"owner_no": "900", "category_nm": "Pizza"}),
        ("unknown_env_or_logtype", 0, {"shop_no": "7", "env": "release"}),
        ("no_demand", 0, {"shop_no": "7", "env": "TEST"}),
        (
            "no_demand_in_neighborhood",
            0,
            {"shop_no": "7", "neighborhood_nm": "Old Town"},
        ),
        ("never_shown", 2, {"shop_no": "9", "neighborhood_cd": " 1101"}),
        ("partly_shown", 6, {"owner_no": "900"}),
        ("always_shown", 2, {"shop_no": "7", "end": "11 00:00:00"}),
    ]
    data.add(
        "audit_tickets",
        [make_ticket(ticket_id, **case[2]) for ticket_id, case in enumerate(cases)],
    )
    diagnosis_df = diagnosis.ticket_diagnosis(spark, data.path).orderBy("ticket_id")
    assert collect_tuples(diagnosis_df, "diagnosis", "audited_requests") == [
        case[:2] for case in cases
    ]
