from __future__ import annotations

import random
from datetime import timedelta

import pytest

from listinglens.operators import ordering
from listinglens.periods import DayRange
from listinglens.plans.exposure.causes import miss_causes
from tests.builders import (
    at,
    make_request_body,
    list_data_files,
    jan,
    request,
    shop,
    collect_tuples,
    update,
)
from tests.metrics import measuring
from tests.sql_checks import assert_matches_definition


def test_classifies_each_miss_cause(spark, data):
    data.add("shops", [shop(1)])
    data.add(
        "shop_updates",
        [
            update(1, "10 13:00:00", 1, "D"),
            update(2, "10 13:00:00", 1, block_yn=None),
            update(3, "10 14:00:00", 1, ct_cd="2"),
            update(4, "10 15:00:00", 1, "D"),
            update(5, "10 16:00:00", 1, "I"),
        ],
    )
    page_size_two_body = make_request_body().replace('"size":25', '"size":"2"')
    data.add(
        "request_log",
        [
            request("10 09:00:00", [1]),
            request("10 10:00:00", [1]),
            request("10 10:00:00", [2]),
            request("10 11:00:00", None),
            request("10 11:30:00", []),
            request("10 12:59:59.999", [2, None], request=page_size_two_body),
            *[request("10 13:00:00", [])] * 2,
            request("10 14:10:00", [1]),
            request("10 14:20:00", [2]),
            request("10 15:00:00", [2]),
            request("10 16:00:00", [2]),
            request("10 17:00:00", [2], request=make_request_body(offset=25)),
            request("10 18:00:00", [1]),
        ],
    )
    rows = collect_tuples(
        miss_causes(spark, data.path), "cause", "misses", "first_missed", "last_missed"
    )
    assert sorted(rows) == [
        ("deleted", 1, at("10 15:00:00"), at("10 15:00:00")),
        ("inactive", 2, at("10 13:00:00"), at("10 13:00:00")),
        ("moved", 1, at("10 14:20:00"), at("10 14:20:00")),
        ("no_results", 2, at("10 11:00:00"), at("10 11:30:00")),
        ("page_full", 1, at("10 12:59:59.999"), at("10 12:59:59.999")),
        ("unexplained", 2, at("10 10:00:00"), at("10 16:00:00")),
    ]


def test_rerun_overwrites_only_requested_partitions(spark, data, out_dir):
    data.add("shops", [shop(1)])
    data.add("request_log", [request("10 12:00:00", [2]), request("11 12:00:00", [2])])
    miss_causes(spark, data.path, out_dir=out_dir)
    other_day_files = list_data_files(f"{out_dir}/miss_causes/log_dt=2024-01-10")
    data.add("shop_updates", [update(1, "01 00:00:00", 1, "D")])
    miss_causes(spark, data.path, DayRange.single(jan(11)), out_dir)
    stored_rows = collect_tuples(
        spark.read.parquet(f"{out_dir}/miss_causes"), "log_dt", "cause"
    )
    assert sorted(stored_rows) == [(jan(10), "unexplained"), (jan(11), "deleted")]
    assert other_day_files and other_day_files <= list_data_files(out_dir)


def test_classifies_ten_million_misses_without_materializing_them(spark, data):
    data.add("shops", map(shop, range(1, 2_001)))
    timestamps = (at("10 12:00:00") + timedelta(seconds=i) for i in range(5_000))
    data.add("request_log", [request(ts, [1]) for ts in timestamps])
    with measuring(spark) as metrics:
        misses = collect_tuples(miss_causes(spark, data.path), "misses")
    assert misses == [(5_000,)] * 1_999 and metrics.rows_shuffled < 200_000


def test_ignores_requests_with_null_partition_date(spark, data):
    data.add("shops", [shop(1)])
    data.add(
        "request_log",
        [request("10 12:00:00", [2], log_dt=day) for day in (jan(10), None)],
    )
    assert collect_tuples(miss_causes(spark, data.path), "log_dt", "misses") == [
        (jan(10), 1)
    ]


def test_avoids_shuffling_individual_result_elements(spark, data):
    rng = random.Random(1)
    data.add("shops", map(shop, range(1, 41)))
    data.add("shop_updates", [update(1, "10 12:10:00", 1, "D")])
    timestamps = (at("10 12:00:00") + timedelta(seconds=i) for i in range(2_000))
    data.add(
        "request_log", [request(ts, rng.sample(range(1, 41), 20)) for ts in timestamps]
    )
    with measuring(spark) as metrics:
        misses = collect_tuples(miss_causes(spark, data.path), "misses")
    assert (
        sum(count for (count,) in misses) == 40_000 and metrics.rows_shuffled < 10_000
    )


@pytest.mark.parametrize(
    "limit", [ordering.MAX_ROWS_PER_WINDOW, 3], ids=["whole", "in blocks"]
)
def test_handles_ties_duplicates_nulls_and_updates_between_requests(
    spark, data, monkeypatch, limit
):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", limit)
    rng = random.Random(2)
    timestamps = [
        f"{day} {hour}:{tens}0:00"
        for day in (10, 11)
        for hour in (11, 12)
        for tens in "0135"
    ]
    data.add(
        "shops", [*map(shop, range(1, 6)), shop(6, ct_cd="2"), shop(7, rgn2_cd=None)]
    )
    states = [{}, {}, {"kind": "D"}, {"use_yn": None}, {"ct_cd": "2"}]
    updates = [
        update(
            update_id, rng.choice(timestamps), rng.randint(2, 8), **rng.choice(states)
        )
        for update_id in range(40)
    ]
    data.add("shop_updates", [*updates, *updates[:5]])
    # The malformed element is synthetic test data.
    elements = [*range(1, 9), None, "{broken"]
    result_lists = [
        None,
        *(rng.choices(elements, k=rng.choice([0, 3, 12, 25])) for _ in range(60)),
    ]
    bodies = [
        make_request_body(),
        make_request_body(),
        make_request_body(category=2),
        None,
    ]
    log_rows = [
        request(
            rng.choice(timestamps[1:-1]),
            rng.choice(result_lists),
            request=rng.choice(bodies),
        )
        for _ in range(200)
    ]
    data.add(
        "request_log",
        [*log_rows, *log_rows[:40], request(timestamps[0], [1], log_date=None)],
    )
    for unused_table in ("legacy_log", "log_feed", "audit_tickets"):
        data.add(unused_table, [])
    assert_matches_definition(
        miss_causes(spark, data.path).toArrow(), "miss_causes", data.path
    )
