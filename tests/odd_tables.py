"""Generate small edge-case tables with many ties, duplicates, nulls and boundary values.

All data is synthetic, including the deliberately malformed JSON.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    CODES,
    UTC_OFFSET,
    DataFolder,
    at,
    make_request_body,
    code,
    element,
    line,
    payload,
    request,
    shop,
    make_ticket,
    update,
)

# Local times at the boundaries of local days, UTC days and the preset windows.
_BASE_TIMES = (
    "01 00:00:00",
    "01 10:30:00",
    "10 22:00:00",
    "11 02:59:59",
    "13 12:00:00",
    "14 23:59:59",
    "15 11:30:00",
    "19 23:59:00",
    "20 08:59:59",
    "20 12:00:00",
    "21 13:29:59",
    "22 12:00:00",
    "28 22:15:00",
    "28 23:59:59",
)
_TIME_OFFSETS_MS = (
    0,
    0,
    0,
    -1,
    1,
    999,
    1_000,
    59_999,
    60_000,
    120_000,
    720_000,
    720_001,
    1_320_002,
)
_SHOP_NUMBERS = (*range(1, 15), 100, 23)
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_EDGE_CASE_SHOP_NUMBERS = ("", "007", "\uffee", "🍜")
_EDGE_CASE_TIMES = (
    datetime(1969, 12, 31, 14, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30),
)

_EXTRA_CODES = [
    *(CODES[index] for index in (0, 1, 3, 3, 6)),
    code("B0006", "20", "Hidden", ref_9="N"),
    code("B0006", "30", None, ref_9="Y"),
    code("B0007", "130", "Avrelia", ref_1="10"),
    code("B0007", "140", "Harbor", ref_1="20"),
    code("B0007", "310", None, ref_1="30"),
    code("B0007", "99999", "None", ref_1="10"),
    code("B0008", "1301", "Avrelia", ref_1="10", ref_2="130"),
    code("B0008", "1401", "Astray", ref_1="10", ref_2="140"),
    code("B0008", "1501", "Adrift", ref_1="10", ref_2="99999"),
    code("B0008", "1601", "Orphan", ref_1=None, ref_2="777"),
    code("B0008", "1701", "Closed", ref_1="10", ref_2="110", use_yn="y"),
    code("B0008", "3101", None, ref_1="30", ref_2="310"),
    code("B0013", "3", "Pizza", use_yn="N", ref_13="Y"),
    code("B0013", "4", None),
    code("B0021", "1101", "Another list"),
]


def generate_edge_case_tables(root: Path, seed: int = 7) -> DataFolder:
    """Write all seven tables, splitting each log and feed across files in arbitrary order."""
    rng, data = random.Random(seed), DataFolder(root)
    log_rows = [_random_request(rng) for _ in range(900)]
    log_rows += [request("20 12:00:00", [1, 2, 3])] * 450
    log_rows += [request("20 12:00:01", [_random_element(rng) for _ in range(300)])]
    feed_rows = [_random_feed_line(rng, line_id, log_rows) for line_id in range(150)]
    tickets = [_random_ticket(rng, ticket_id) for ticket_id in range(90)]
    for table, rows in {
        "request_log": log_rows,
        "log_feed": feed_rows,
        "audit_tickets": tickets,
    }.items():
        rng.shuffle(rows)
        for part in range(3):
            data.add(table, rows[part::3])
    data.add("legacy_log", [_random_legacy_request(rng) for _ in range(300)])
    data.add(
        "shops",
        [
            shop(shop_no, **_random_shop_attributes(rng))
            for shop_no in (*range(1, 13), 23, 40, 41)
        ],
    )
    data.add("shops", map(shop, _EDGE_CASE_SHOP_NUMBERS))
    updates = [_random_update(rng, update_id) for update_id in range(70)]
    data.add("shop_updates", updates + updates[:9])
    data.add("codes", _EXTRA_CODES)
    data.add("request_log", [_random_search(rng) for _ in range(120)])
    return data


def _pick_usual_or_edge_case(
    rng: random.Random, usual, *edge_cases, share: float = 0.8
):
    return usual if rng.random() < share else rng.choice(edge_cases)


def _random_time(rng: random.Random) -> datetime:
    return at(rng.choice(_BASE_TIMES)) + timedelta(
        milliseconds=rng.choice(_TIME_OFFSETS_MS)
    )


def _random_body(rng: random.Random) -> str | None:
    other_neighborhoods = (
        1102,
        1102,
        1201,
        1301,
        1401,
        1501,
        1601,
        1701,
        3101,
        "1101",
        None,
        -5,
    )
    body = make_request_body(
        _pick_usual_or_edge_case(rng, 1101, *other_neighborhoods, share=0.55),
        _pick_usual_or_edge_case(rng, 1, 2, 2, 3, 4, "1", None, share=0.7),
        _pick_usual_or_edge_case(rng, 0, 5, 10, 100, "0", "next", None, 1234567890),
        **rng.choice([{}, {"franchiseNumber": 3}, {"franchiseNumber": "4"}]),
    )
    body_with_spaces = json.dumps(json.loads(body))
    return _pick_usual_or_edge_case(
        rng,
        body,
        body_with_spaces,
        body[:-9],
        body + " x",
        f"[{body}]",
        "",
        None,
        share=0.88,
    )


def _random_element(rng: random.Random) -> str | None:
    shop_no = rng.choice(_SHOP_NUMBERS)
    period = {
        "startAt": _pick_usual_or_edge_case(
            rng, "2024-01-14", "2024-02-30", "2024-1-5", None
        ),
        "finishAt": rng.choice(["2024-01-20", None, "later"]),
    }
    element_json = element(
        _pick_usual_or_edge_case(
            rng,
            shop_no,
            str(shop_no),
            f" {shop_no}",
            None,
            *_EDGE_CASE_SHOP_NUMBERS,
            share=0.85,
        ),
        rng.choice([None, "BASIC", "PLUS", "PREMIUM", "plus"]),
        _pick_usual_or_edge_case(
            rng, rng.choice([10.5, 50.5, 90.5]), None, "high", "70.5", 7
        ),
        **rng.choice(
            [
                {},
                {"closeDate": period},
                {"temporaryCloseDate": period, "closeDate": period},
            ]
        ),
        **_pick_usual_or_edge_case(
            rng,
            {},
            {"shopOpened": False},
            {"shopOpened": None},
            {"shopAdsInService": 5},
        ),
    )
    return _pick_usual_or_edge_case(
        rng,
        element_json,
        None,
        element_json[:-1],
        element_json[:20],
        element_json + "}",
        str(shop_no),
        share=0.9,
    )


def _random_request(rng: random.Random) -> dict:
    results = _pick_usual_or_edge_case(
        rng,
        [_random_element(rng) for _ in range(rng.randint(1, 5))],
        [],
        None,
        share=0.9,
    )
    row = request(_random_time(rng), results, request=_random_body(rng))
    row["servicetype"], row["logtype"] = _pick_usual_or_edge_case(
        rng,
        ("MARKET", "MarketListingLog"),
        *[("MARKET", "MarketFranchiseListingLog"), ("COURIER", "CourierListingLog")]
        * 4,
        ("MARKET", "MarketSearchLog"),
        ("MARKET", "MarketCurationLog"),
        ("MARKET", "Market listing"),
        ("MARKET", None),
        ("COURIER", "CourierInquiryLog"),
        ("COURIER", None),
        ("OTHER", "ListingLog"),
        (None, "Listing"),
        ("", ""),
        ("MARKET ", "MarketListingLog\n"),
        share=0.55,
    )
    return row | {
        "env": _pick_usual_or_edge_case(
            rng, "RELEASE", "TEST", "release", None, share=0.93
        ),
        "log_dt": row["log_dt"]
        + timedelta(days=_pick_usual_or_edge_case(rng, 0, 1, 2, -1, share=0.9)),
        "log_hour": _pick_usual_or_edge_case(
            rng, row["log_hour"], None, -1, 24, 12, share=0.9
        ),
        "log_date": _pick_usual_or_edge_case(
            rng, row["log_date"], None, None, *_EDGE_CASE_TIMES, share=0.94
        ),
    }


def _random_search(rng: random.Random) -> dict:
    keywords = (
        " Fried \t\r\n RICE ",
        "국수",
        "ÉCLAIR",
        "a\xa0b\x0c",
        '"hot"',
        12,
        "",
        " \n",
        None,
    )
    body = make_request_body(
        rng.choice([1101, "1101", 1102, None]),
        offset=_pick_usual_or_edge_case(rng, 0, 25, "next"),
        keyword=_pick_usual_or_edge_case(
            rng, "fried rice", "long " * 900, *keywords, share=0.3
        ),
    )
    logtype = rng.choice(["MarketSearchLog", "CourierSearchLog"])
    return _random_request(rng) | {
        "logtype": logtype,
        "request": _pick_usual_or_edge_case(rng, body, body[:-1], share=0.9),
    }


def _random_legacy_request(rng: random.Random) -> dict:
    base_time = rng.choice([datetime(2023, 12, 18), datetime(2023, 12, 31, 23, 59, 59)])
    shop_numbers = [str(rng.choice(_SHOP_NUMBERS)) for _ in range(rng.randint(0, 5))]
    return request(
        base_time + timedelta(milliseconds=rng.choice([-1, 0, 0, 1])),
        [
            _pick_usual_or_edge_case(
                rng, shop_no, f" {shop_no}", "", None, f"{shop_no}\n"
            )
            for shop_no in shop_numbers
        ],
        request=_random_body(rng),
        logtype=_pick_usual_or_edge_case(
            rng, "MarketListingLog", "CourierListingLog", "MarketSearchLog"
        ),
    )


def _random_feed_line(rng: random.Random, line_id: int, log_rows: list[dict]) -> dict:
    row = rng.choice([_random_request(rng), _random_request(rng), rng.choice(log_rows)])
    payload_json = payload(row)
    reordered_json = json.dumps(
        dict(reversed(json.loads(payload_json).items())) | {"extra": [1]}
    )
    invalid_timestamps = (
        "2024-01-32 09:00:00",
        "2024-01-20 24:00:00",
        "2024-01-20T09:00:00",
        5,
    )
    return line(
        line_id,
        _pick_usual_or_edge_case(
            rng,
            rng.choice([payload_json, reordered_json]),
            *(payload(row, log_date=timestamp) for timestamp in invalid_timestamps),
            *(payload(row, resultshops=value) for value in ("[]", "", {"a": 1}, 3)),
            payload(row, log_date=None, resultshops="none"),
            *(
                None,
                "",
                "null",
                "[]",
                payload_json[:-1],
                payload_json + payload_json,
                "WARN buffer full",
            ),
            share=0.65,
        ),
    )


def _random_shop_attributes(rng: random.Random) -> dict:
    names = (
        "",
        None,
        " Corner House ",
        'The "Best", Kitchen\r\n',
        "행복 식당 🍜",
        "\\N",
    )
    return {
        "shop_nm": _pick_usual_or_edge_case(rng, "Kitchen", *names, share=0.4),
        "shop_owner_no": _pick_usual_or_edge_case(
            rng, "7001", "900", "901", None, share=0.4
        ),
        "rgn1_cd": _pick_usual_or_edge_case(rng, "10", None, "20"),
        "rgn2_cd": _pick_usual_or_edge_case(rng, "110", "120", "130", None),
        "rgn3_cd": _pick_usual_or_edge_case(rng, "1101", "1102", "1701", "0"),
        "ct_cd": _pick_usual_or_edge_case(rng, "1", "2", "3", None),
        "use_yn": _pick_usual_or_edge_case(rng, "Y", "N", "y", None, share=0.9),
        "block_yn": _pick_usual_or_edge_case(rng, "N", "Y", None, share=0.9),
    }


def _random_update(rng: random.Random, update_id: int) -> dict:
    shop_no = _pick_usual_or_edge_case(rng, 3, 1, 2, 5, 13, 14, share=0.4)
    attributes = rng.choice([{}, _random_shop_attributes(rng)])
    return update(
        update_id, rng.choice(_BASE_TIMES), shop_no, rng.choice("UUUID"), **attributes
    )


def _random_ticket(rng: random.Random, ticket_id: int) -> dict:
    start, end = sorted(rng.choices(_BASE_TIMES, k=2), reverse=rng.random() < 0.1)
    row = make_ticket(
        ticket_id,
        start,
        end,
        opened_at=_random_time(rng) - UTC_OFFSET - timedelta(rng.randint(0, 1)),
    )
    edge_case_end_times = (
        "9999-12-31 23:59:59",
        f" {row['end_text']}.001 ",
        "2024-01-30",
        None,
    )
    return row | {
        "start_text": _pick_usual_or_edge_case(
            rng, row["start_text"], "0024-01-10 00:00:00", share=0.95
        ),
        "end_text": _pick_usual_or_edge_case(
            rng, row["end_text"], *edge_case_end_times
        ),
        "env": _pick_usual_or_edge_case(rng, None, "", "TEST", "RELEASE "),
        "logtype": _pick_usual_or_edge_case(rng, "", "CourierListingLog", None),
        "full_list": rng.choice(["Y", "N", None]),
        "shop_no": _pick_usual_or_edge_case(
            rng, str(rng.choice(_SHOP_NUMBERS)), "", "", None, " ", " 2 ", share=0.6
        ),
        "owner_no": _pick_usual_or_edge_case(
            rng, "", "7001", " 7001", None, " ", share=0.5
        ),
        "neighborhood_cd": _pick_usual_or_edge_case(rng, None, "1101 ", "1102"),
        "neighborhood_nm": _pick_usual_or_edge_case(
            rng, "", "Dockside", " ", share=0.9
        ),
        "category_cd": _pick_usual_or_edge_case(rng, "", "1", "2", share=0.9),
        "category_nm": _pick_usual_or_edge_case(rng, None, " Noodles", share=0.9),
    }
