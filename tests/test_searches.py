from __future__ import annotations

import pytest

from listinglens.periods import DayRange
from listinglens.plans.demand.searches import search_term_demand
from tests.builders import make_request_body, jan, request, collect_tuples


def search(day, keyword, results, neighborhood=1101, offset=0):
    body = make_request_body(neighborhood, offset=offset, keyword=keyword)
    return request(
        f"{day:02d} 12:00:00", results, logtype="MarketSearchLog", request=body
    )


@pytest.fixture
def three_weeks(data):
    rows = [
        search(7, "Fried  RICE", [9, 9, 10]),
        search(8, "\tfried\nrice ", [9], 1102),
        search(9, "fried rice", [None, "{}"], None),
        search(14, "fried rice", None),
        search(14, "fried rice", [5], offset=25),
        search(14, " ", [5]),
        search(22, "fried rice", []),
    ]
    data.add("request_log", rows)
    return data.path


def test_normalizes_terms_and_counts_missing_week_as_zero(spark, three_weeks):
    assert sorted(collect_tuples(search_term_demand(spark, three_weeks))) == [
        ("fried rice", jan(1), 1, 0, 1, 0, "10"),
        ("fried rice", jan(8), 3, 2, 2, 1, "9"),
        ("fried rice", jan(22), 1, 1, 1, 0, None),
    ]


def test_single_day_range_compares_full_week_with_previous_week(spark, three_weeks):
    demand_df = search_term_demand(spark, three_weeks, DayRange.single(jan(10)))
    assert collect_tuples(demand_df) == [("fried rice", jan(8), 3, 2, 2, 1, "9")]
