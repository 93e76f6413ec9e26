"""Test market components and shop PageRank against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest

from listinglens.operators import graphs
from listinglens.plans.ranking.rivals import shop_market_components, shop_prominence
from tests.builders import request, collect_tuples


@pytest.fixture
def pages(data):
    """Return shop numbers per page. The logged pages also include null and malformed elements."""
    rng = random.Random(3)
    shop_lists = [
        rng.choices(range(base, base + 12), k=rng.randint(0, 4))
        for base in (1, 9, 95, 300) * 15
    ]
    shop_lists += [[500], [501, 501], *[[1, 2, 3]] * 30]
    rows = [
        request("10 12:00:00", [*ids[:1], None, '{"shopNumber":500', *ids[1:]])
        for ids in shop_lists
    ]
    data.add("request_log", [*rows, request("10 12:00:00", [1, 500], env="TEST")])
    return [[str(shop_no) for shop_no in ids] for ids in shop_lists]


def test_markets_are_connected_components_of_shops_sharing_pages(spark, data, pages):
    components = []
    for page in map(set, pages):
        overlapping = [component for component in components if component & page]
        components = [component for component in components if not component & page] + [
            page.union(*overlapping)
        ]
    expected = [
        (shop_no, min(component), len(component))
        for component in components
        for shop_no in component
    ]
    assert sorted(collect_tuples(shop_market_components(spark, data.path))) == sorted(
        expected
    )


def reference_page_rank(pages, iterations):
    shops = {shop_no for page in pages for shop_no in page}
    edges = Counter(
        (src, dst) for page in pages for dst, src in pairwise(page) if src != dst
    )
    out_degree = Counter(src for src, _ in edges.elements())
    ranks = dict.fromkeys(shops, 1 / len(shops))
    for _ in range(iterations):
        dangling_mass = sum(ranks[shop_no] for shop_no in shops - out_degree.keys())
        contributions = dict.fromkeys(shops, dangling_mass / len(shops))
        for (src, dst), weight in edges.items():
            contributions[dst] += ranks[src] * weight / out_degree[src]
        ranks = {
            shop_no: 0.15 / len(shops) + 0.85 * contributions[shop_no]
            for shop_no in shops
        }
    return ranks


def test_prominence_matches_page_rank_over_adjacent_shops(spark, data, pages):
    actual = dict(collect_tuples(shop_prominence(spark, data.path)))
    assert actual == pytest.approx(reference_page_rank(pages, 20), rel=1e-10)


@pytest.mark.parametrize("max_nodes", [0, graphs.MAX_BROADCAST_NODES])
def test_prominence_with_salted_hub_nodes(
    spark, data, pages, monkeypatch, configure, max_nodes
):
    monkeypatch.setattr(graphs, "MAX_BROADCAST_NODES", max_nodes)
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 4)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    actual = dict(collect_tuples(shop_prominence(spark, data.path, iterations=3)))
    assert actual == pytest.approx(reference_page_rank(pages, 3), rel=1e-10)
