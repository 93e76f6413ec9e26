"""Test the models against held-out data and known effects injected into synthetic traffic."""

from __future__ import annotations

import random
import re
from datetime import timedelta

import numpy as np
import pytest

from listinglens import presets
from listinglens.plans.models.ad_upgrades import EXCLUSION_REASONS, ad_upgrade_effect
from listinglens.plans.models.demand_clusters import neighborhood_demand_clusters
from listinglens.plans.models.exposure_anomalies import (
    exposure_anomaly_model,
    build_shop_day_facts,
)
from listinglens.plans.models.load_forecast import load_forecast
from listinglens.plans.models.top_slot import top_slot_model
from listinglens.sources.tables import read_tables
from tests.builders import (
    at,
    make_request_body,
    element,
    jan,
    request,
    shop,
    collect_tuples,
    update,
)
from tests.metrics import get_explain_output
from tests.odd_tables import generate_edge_case_tables
from tests.sql_checks import fetch_rows


def read_recorded_errors(spark, out_dir, job):
    return spark.read.parquet(f"{out_dir}/{job}/v000001/errors").collect()


def test_forecast_beats_mean_baseline_and_records_errors(spark, sample_dir, out_dir):
    forecast = load_forecast(
        spark, sample_dir, presets.TRAINING_DAYS, out_dir=out_dir
    ).toPandas()
    expected_counts = fetch_rows(
        sample_dir,
        """SELECT servicetype, date_trunc('hour', local_ts), count(*) FROM production
        WHERE servicetype IN ('MARKET', 'COURIER')
            AND local_ts::DATE BETWEEN '2024-01-22' AND '2024-01-28' GROUP BY ALL""",
    )
    nonzero = forecast[forecast.actual > 0]
    assert len(forecast) == 336 and (forecast.forecast >= 0).all()
    assert sorted(zip(nonzero.servicetype, nonzero.hour_ts, nonzero.actual)) == sorted(
        expected_counts
    )

    mse = (
        ((forecast.actual - forecast.forecast) ** 2)
        .groupby(forecast.servicetype)
        .mean()
    )
    recorded = read_recorded_errors(spark, out_dir, "load_forecast")
    assert {row.servicetype: row.model_error for row in recorded} == pytest.approx(
        dict(mse)
    )
    assert all(row.model_error < 0.75 * row.baseline_error for row in recorded)


def test_forecast_ignores_requests_after_training_period_in_any_partition(spark, data):
    def run_forecast():
        df = load_forecast(spark, data.path, presets.TRAINING_DAYS)
        return sorted(collect_tuples(df.where("forecast > 0"), "hour_ts", "forecast"))

    data.add(
        "request_log", [request(f"{day:02d} 12:00:00") for day in range(1, 22)] * 4
    )
    expected = [(at(f"{day} 12:00:00"), pytest.approx(4)) for day in range(22, 29)]
    assert run_forecast() == expected
    data.add(
        "request_log",
        [request("22 00:00:00", log_dt=jan(21)), request("05 03:00:00", log_date=None)],
    )
    assert run_forecast() == expected


def test_top_slot_model_beats_base_rate(spark, sample_dir, out_dir):
    scored = top_slot_model(spark, sample_dir, jan(21), out_dir=out_dir).toPandas()
    [(base_rate,)] = fetch_rows(
        sample_dir,
        """SELECT avg((rank <= 3)::INT) FROM appearance
        WHERE logtype = 'MarketListingLog' AND page_offset = 0 AND log_dt <= '2024-01-21'""",
    )
    [recorded] = read_recorded_errors(spark, out_dir, "top_slot_model")
    assert recorded.model_error == pytest.approx(
        ((scored.probability - scored.top_slot) ** 2).mean()
    )
    assert recorded.baseline_error == pytest.approx(
        ((base_rate - scored.top_slot) ** 2).mean()
    )
    assert recorded.model_error < 0.6 * recorded.baseline_error


def test_top_slot_model_keeps_examples_with_missing_values(spark, tmp_path):
    data = generate_edge_case_tables(tmp_path)
    expected = fetch_rows(
        data.path,
        """SELECT log_dt, local_ts, shop_no, rank, rank <= 3 FROM appearance
        WHERE logtype = 'MarketListingLog' AND page_offset = 0 AND log_dt > '2024-01-21'""",
    )
    rows = collect_tuples(top_slot_model(spark, data.path, jan(21)))
    assert sorted((row[:5] for row in rows), key=str) == sorted(expected, key=str)
    assert all(0 <= row[5] <= 1 for row in rows)


@pytest.mark.parametrize("scale", [0.001, 10_000])
def test_top_slot_model_is_robust_to_score_scale(spark, data, scale):
    rng = random.Random(1)

    def make_page():
        scores = sorted((scale * (1 + rng.random()) for _ in range(10)), reverse=True)
        return [
            element(shop_no, score=score) for shop_no, score in enumerate(scores, 1)
        ]

    for day in (20, 22):
        data.add(
            "request_log", make_listing_requests(day, (make_page() for _ in range(60)))
        )
    scored = top_slot_model(spark, data.path, jan(21)).toPandas()
    assert ((scored.probability > 0.5) == scored.top_slot).mean() > 0.85


def test_clusters_converge_and_are_no_worse_than_peak_hour_baseline(
    spark, sample_dir, out_dir
):
    result = neighborhood_demand_clusters(spark, sample_dir, out_dir=out_dir).toPandas()
    request_hours = dict(
        fetch_rows(
            sample_dir,
            """SELECT neighborhood_cd, list(hour(local_ts)) FROM production
            WHERE neighborhood_cd IS NOT NULL AND log_date IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 20""",
        )
    )
    assert sorted(result.neighborhood_cd) == sorted(request_hours)
    counts = np.array(
        [
            np.bincount(request_hours[code], minlength=24)
            for code in result.neighborhood_cd
        ]
    )
    profiles = counts / result.requests.to_numpy()[:, None]
    assert list(result.peak_hour) == list(counts.argmax(axis=1))

    centroids = np.array(
        [profiles[result.cluster == label].mean(axis=0) for label in range(3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        distances[result.index, result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.99

    baseline_labels = np.select(
        [result.peak_hour.between(5, 14), result.peak_hour.between(15, 20)], [0, 1], 2
    )
    baseline_sse = sum(
        profiles[baseline_labels == label].var(axis=0).sum()
        * sum(baseline_labels == label)
        for label in set(baseline_labels)
    )
    assert (result.distance**2).sum() <= baseline_sse + 1e-12

    saved = (
        spark.read.parquet(f"{out_dir}/demand_clusters/v000001")
        .orderBy("cluster")
        .collect()
    )
    assert np.allclose([row.mean_profile for row in saved], centroids)
    assert [row.neighborhoods for row in saved] == list(np.bincount(result.cluster))


@pytest.mark.parametrize(
    ("hours", "clusters"), [([11, 11, 12, 13], 3), ([23, 23, 23, 22], 2), ([23] * 3, 1)]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, data, hours, clusters):
    rows = [
        request(f"10 {hour}:00:00", request=make_request_body(code))
        for code, hour in enumerate(hours, 1)
    ]
    invalid_rows = [
        request("10 03:00:00", request=None),
        request("10 03:00:00", log_date=None),
    ]
    data.add("request_log", (rows + invalid_rows) * 20 + [request("10 03:00:00")] * 19)
    result = collect_tuples(
        neighborhood_demand_clusters(spark, data.path), "cluster", "distance"
    )
    assert set(result) == {(label, 0.0) for label in range(clusters)}


def make_listing_requests(day, pages):
    start = at(f"{day:02d} 13:00:00")
    return [request(start + timedelta(seconds=n), page) for n, page in enumerate(pages)]


def test_flags_only_unexplained_shortfalls(spark, data):
    rng = random.Random(6)
    closed_days = {2: range(5, 9), 3: range(16, 19)}
    blocked_from = {4: 7, 5: 17}

    def generate_page(day):
        for shop_no in range(1, 21):
            is_unavailable = day in closed_days.get(
                shop_no, ()
            ) or day >= blocked_from.get(shop_no, 99)
            show_rate = 0.8 if shop_no % 2 else 0.5
            if (
                not is_unavailable
                and (shop_no, day) != (9, 18)
                and rng.random() < show_rate
            ):
                days = closed_days.get(shop_no)
                period = days and {
                    "startAt": str(jan(days[0])),
                    "finishAt": str(jan(days[-1])),
                }
                yield element(
                    shop_no, "PLUS" if shop_no % 2 else None, closeDate=period
                )

    data.add("shops", map(shop, range(1, 21)))
    data.add(
        "shop_updates",
        [
            update(n, f"{day:02d} 01:00:00", n, block_yn="Y")
            for n, day in blocked_from.items()
        ],
    )
    for day in range(1, 22):
        data.add(
            "request_log",
            make_listing_requests(
                day, ([*generate_page(day), None] for _ in range(60))
            ),
        )

    result = exposure_anomaly_model(spark, data.path, threshold=4.0).toPandas()
    flagged = result[result.shortfall]
    assert len(result) == 20 * 21
    assert list(zip(flagged.shop_no, flagged.log_dt, flagged.held_out)) == [
        ("9", jan(18), True)
    ]
    assert flagged.expected_requests.item() == pytest.approx(48, abs=3)
    assert result[result.closed | ~result.in_service].expected_requests.max() < 1


@pytest.mark.parametrize(("shops", "left_in_list"), [(1, []), (1, [99]), (5, [99])])
def test_flags_outage_of_single_shop_or_entire_segment(
    spark, data, shops, left_in_list
):
    rng = random.Random(2)
    shop_nos = range(1, shops + 1)
    data.add("shops", map(shop, shop_nos))
    for day in range(1, 22):
        pages = (
            [n for n in shop_nos if day != 18 and rng.random() < 0.9] for _ in range(60)
        )
        data.add(
            "request_log",
            make_listing_requests(day, (page + left_in_list for page in pages)),
        )

    flagged = (
        exposure_anomaly_model(spark, data.path, threshold=4.0)
        .where("shortfall")
        .toPandas()
    )
    assert list(flagged.log_dt) == [jan(18)] * shops
    assert list(flagged.expected_requests) == pytest.approx([54] * shops, abs=2)


def test_held_out_days_is_applied_and_validated(spark, data):
    data.add("shops", [shop(1)])
    data.add("request_log", [request(f"1{day} 12:00:00", [1]) for day in range(4)])
    assert (
        exposure_anomaly_model(spark, data.path, held_out_days=3)
        .where("held_out")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="Cannot hold out 4"):
        exposure_anomaly_model(spark, data.path, held_out_days=4)


def test_exposure_model_beats_constant_rate_on_held_out_days(
    spark, sample_dir, out_dir
):
    result = exposure_anomaly_model(spark, sample_dir, out_dir=out_dir).toPandas()
    [recorded] = read_recorded_errors(spark, out_dir, "exposure_anomalies")
    assert recorded.examples == result.held_out.sum()
    assert recorded.model_error < 0.7 * recorded.baseline_error
    assert not result.isna().any().any() and 0 < result.shortfall.mean() < 0.05


def test_exposure_model_counts_are_correct_on_edge_case_data(spark, tmp_path):
    data = generate_edge_case_tables(tmp_path)
    unchanged_shop_counts = fetch_rows(
        data.path,
        """SELECT shop_no, log_dt, count(*), count(rank) FROM eligible_pair
        ANTI JOIN shop_updates USING (shop_no)
        WHERE env = 'RELEASE' AND logtype = 'MarketListingLog' GROUP BY ALL""",
    )
    result = exposure_anomaly_model(spark, data.path)
    counts = collect_tuples(
        result.dropna(), "shop_no", "log_dt", "eligible_requests", "shown_requests"
    )
    assert unchanged_shop_counts and set(unchanged_shop_counts) <= set(counts)
    assert len({row[:2] for row in counts}) == result.count()


def test_upgrade_effect_excludes_common_trend(spark, data):
    def make_page(day, n):
        """Build a page: from the 11th, show rates rise by 0.2, plus 0.3 for upgraded shop 1."""
        upgraded, trend = day >= 11, 2 * (day >= 11)
        controls = [element(shop_no, "BASIC") for shop_no in (2, 3) if n < 4 + trend]
        treated = [element(1, "PREMIUM" if upgraded else "BASIC")] * (
            n < 4 + trend + 3 * upgraded
        )
        return [*treated, *controls, None] if upgraded else [None, *controls, *treated]

    data.add("shops", map(shop, (1, 2, 3)))
    for day in range(1, 22):
        data.add(
            "request_log",
            make_listing_requests(day, (make_page(day, n) for n in range(10))),
        )

    [effect] = ad_upgrade_effect(spark, data.path).collect()
    assert (effect.from_kind, effect.to_kind, effect.upgrades) == (
        "BASIC",
        "PREMIUM",
        1,
    )
    assert (effect.show_rate_before, effect.show_rate_gain) == pytest.approx((0.4, 0.3))
    assert (effect.rank_before, effect.rank_gain) == pytest.approx((4, 3))


def test_rank_gain_includes_page_offset_and_excluded_upgrades_are_counted(spark, data):
    def get_ad_kind(day, upgrade_day):
        return "PLUS" if day >= upgrade_day else "BASIC"

    data.add("shops", [*map(shop, (1, 2, 3, 4)), shop(5, ct_cd="2")])
    for day in range(1, 22):
        first_page = [
            element(2, "BASIC"),
            element(3, get_ad_kind(day, 2)),
            element(4, get_ad_kind(day, 21)),
        ]
        offset = 25 if day >= 11 else 50
        pages = [
            (make_request_body(), [*first_page, element(99, get_ad_kind(day, 11))]),
            (make_request_body(offset=offset), [element(1, get_ad_kind(day, 11))]),
            (make_request_body(category=2), [element(5, get_ad_kind(day, 11))]),
        ]
        timestamp = f"{day:02d} 13:00:00"
        data.add(
            "request_log",
            [request(timestamp, page, request=body) for body, page in pages],
        )

    [effect] = ad_upgrade_effect(spark, data.path).collect()
    assert (effect.rank_before, effect.rank_gain) == (51, 25)
    assert (effect.upgrades, effect.estimated) == (5, 1)
    assert [effect[reason] for reason in EXCLUSION_REASONS] == [1, 1, 1, 1]


def test_shop_day_joins_are_never_broadcast(spark, data, monkeypatch):
    data.add("shops", [shop(1), shop(2)])
    data.add("request_log", [request(f"{day} 12:00:00", [1]) for day in (10, 11, 12)])
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(get_explain_output(df)) or original_checkpoint(df),
    )
    tables = read_tables(
        spark, data.path, "request_log", "shops", "shop_updates", "codes"
    )
    assert build_shop_day_facts(*tables).count() == 6
    join_strategies = re.findall(r"(\w+Join) \[[^]]*log_dt", "".join(plans))
    assert join_strategies == ["SortMergeJoin"] * 3
