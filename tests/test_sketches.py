"""Test that approximate results stay within their error bounds of the exact results."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations

import pytest

from listinglens.periods import DayRange
from listinglens.plans.sketches import summaries
from listinglens.plans.sketches.sampling import (
    sample_requests_stratified,
    draw_stratified_sample,
)
from listinglens.plans.sketches.similarity import (
    MIN_SIMILARITY,
    approx_similar_neighborhoods,
)
from listinglens.sources.tables import read_log
from tests.builders import (
    DataFolder,
    at,
    make_request_body,
    jan,
    request,
    collect_tuples,
)
from tests.odd_tables import generate_edge_case_tables
from tests.sql_checks import fetch_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path):
    return (
        sample_dir
        if request.param == "sample"
        else generate_edge_case_tables(tmp_path).path
    )


def test_reach_approximates_exact_distinct_count(spark, data_dir):
    exact = fetch_rows(
        data_dir,
        """SELECT province_cd, log_dt, count(DISTINCT shop_no)
        FROM appearance JOIN strict_chain USING (neighborhood_cd)
        GROUP BY province_cd, ROLLUP (log_dt)""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(summaries.approx_shop_reach(spark, data_dir))
    }
    assert estimates == pytest.approx({row[:2]: row[2] for row in exact}, rel=0.03)


def test_total_reach_merges_stored_sketches(spark, tmp_path, out_dir):
    for day, first_shop in ((10, 1), (11, 10_001)):
        data = DataFolder(tmp_path / str(day))
        page_starts = range(first_shop, first_shop + 20_000, 100)
        data.add(
            "request_log",
            [request(f"{day} 12:00:00", range(n, n + 100)) for n in page_starts],
        )
        reach_df = summaries.approx_shop_reach(
            spark, data.path, DayRange.single(jan(day)), out_dir
        )
    expected = {jan(10): 20_000, jan(11): 20_000, None: 30_000}
    assert dict(collect_tuples(reach_df, "log_dt", "approx_shops")) == pytest.approx(
        expected, rel=0.03
    )


def test_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    groups = fetch_rows(
        data_dir,
        """SELECT category_cd, ad_kind, list(score ORDER BY score) FROM appearance
        WHERE logtype = 'MarketListingLog' AND score IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(summaries.approx_score_quantiles(spark, data_dir))
    }
    assert len(actual) == len(groups)
    for category, ad_kind, scores in groups:
        count, *quantiles = actual[category, ad_kind]
        assert count == len(scores) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            tolerance = 0.002 * count + 1
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_heavy_hitters_with_far_fewer_counters_than_shops(spark, data, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(4)
    shops = [int(rng.paretovariate(0.4)) for _ in range(12_000)]
    for file_index in range(3):
        page_starts = range(file_index * 10, len(shops), 30)
        data.add(
            "request_log",
            [request("10 12:00:00", [*shops[n : n + 10], None]) for n in page_starts],
        )
    exact = Counter(map(str, shops))
    error_bound = len(shops) / 100

    rows = summaries.approx_heavy_shops(spark, data.path, one_in=50).collect()
    estimates = {row.shop_no: row.approx_appearances for row in rows}
    assert len(exact) > 1_000 and {row.total_appearances for row in rows} == {
        len(shops)
    }
    assert {
        shop for shop, count in exact.items() if count > 2 * error_bound
    } <= estimates.keys()
    for shop, estimate in estimates.items():
        assert exact[shop] >= error_bound and abs(exact[shop] - estimate) <= error_bound


def test_finds_similar_neighborhoods_with_exact_jaccard_similarity(spark, data):
    rng = random.Random(5)
    shop_sets = {
        str(100 * area + n): set(
            rng.sample(range(30 * area, 30 * area + 40), rng.randint(22, 40))
        )
        for area in range(1, 7)
        for n in range(12)
    }
    shop_sets |= {
        "": shop_sets["100"],
        "copy": shop_sets["100"],
        "one": {1},
        "two": {1},
    }
    rows = [
        request("10 12:00:00", shops, request=make_request_body(code))
        for code, shops in shop_sets.items()
    ]
    null_key_rows = [
        request("10 12:00:00", [1], request=make_request_body(None)),
        request("10 12:00:00", [None]),
    ]
    data.add("request_log", rows * 2 + null_key_rows)
    exact = {
        (a, b): len(shop_sets[a] & shop_sets[b]) / len(shop_sets[a] | shop_sets[b])
        for a, b in combinations(sorted(shop_sets), 2)
    }

    pairs = collect_tuples(approx_similar_neighborhoods(spark, data.path))
    actual = {(a, b): similarity for a, b, similarity in pairs}
    assert len(actual) == len(pairs) and min(actual.values()) >= MIN_SIMILARITY
    assert actual == pytest.approx({pair: exact[pair] for pair in actual})
    similar_pairs = {pair for pair, similarity in exact.items() if similarity >= 0.7}
    assert len(similar_pairs) > 100 and len(
        similar_pairs & actual.keys()
    ) >= 0.98 * len(similar_pairs)
    assert {
        pair for pair, similarity in exact.items() if similarity == 1
    } <= actual.keys()


def test_sample_fills_every_stratum_with_source_rows(spark, data_dir):
    columns = ("log_dt", "logtype", "log_date", "request", "resultshops")
    log_rows = fetch_rows(data_dir, f"SELECT {', '.join(columns)} FROM production")
    stratum_sizes = Counter(row[:2] for row in log_rows)
    sample = sample_requests_stratified(spark, data_dir).collect()

    expected = [
        (*key, draw, n)
        for key, n in stratum_sizes.items()
        for draw in range(1, min(n, 20) + 1)
    ]
    assert Counter(tuple(row[:4]) for row in sample) == Counter(expected)
    sampled_counts = Counter(
        repr(tuple(row[name] for name in columns)) for row in sample
    )
    assert sampled_counts <= Counter(map(repr, log_rows))


def test_sampling_is_uniform_with_duplicate_rows(spark, data):
    start, rows = at("10 12:00:00"), []
    for stratum in range(150):
        timestamps = [start] * 100 + [
            start + timedelta(seconds=n) for n in range(1, 201)
        ]
        rows += [request(ts, logtype=f"Type{stratum}") for ts in timestamps]
    data.add("request_log", rows)
    log_df = read_log(spark, data.path)

    def collect_sample(df, seed):
        return sorted(
            collect_tuples(
                draw_stratified_sample(df, 20, seed), "logtype", "draw", "log_date"
            )
        )

    sample = collect_sample(log_df, 1)
    bucket_counts = Counter(
        -(-(ts.minute * 60 + ts.second) // 100) for _, _, ts in sample
    )
    assert dict(bucket_counts) == pytest.approx({0: 1_000, 1: 1_000, 2: 1_000}, abs=90)
    assert (
        collect_sample(log_df.repartition(5).sortWithinPartitions("log_date"), 1)
        == sample
        != collect_sample(log_df, 2)
    )
