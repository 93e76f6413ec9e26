"""Test the distributed operators against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listinglens.operators import graphs, joins, ordering
from listinglens.operators.ordering import (
    RunningAggregate,
    with_global_row_number,
    with_running,
)
from listinglens.operators.ranges import count_requests_in_ranges
from tests.builders import at, collect_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def create_df(spark, rows, schema):
    column_names = [column.split()[0] for column in schema.split(",")]
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=column_names), schema)


@pytest.mark.parametrize(
    "limit", [1_000, 100, 0], ids=["no hot key", "one hot key", "all hot"]
)
def test_running_aggregates_carry_across_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", limit)
    rng = random.Random(1)
    rows = [
        (rng.choice("aab"), time, rng.choice([None, *range(50)])) for time in range(200)
    ]
    value_col = F.col("value")
    result = with_running(
        create_df(spark, rows, "key STRING, time LONG, value LONG"),
        ["key"],
        ["time"],
        F.floor(F.col("time") / 7),
        total=RunningAggregate.total(value_col),
        greatest=RunningAggregate.greatest_before(value_col),
        least=RunningAggregate.least_after(value_col),
    )

    def compute_expected(key, time, value):
        before = [v for k, t, v in rows if k == key and t < time and v is not None]
        after = [v for k, t, v in rows if k == key and t > time and v is not None]
        return (
            time,
            sum(before) + (value or 0),
            max(before, default=None),
            min(after, default=None),
        )

    actual = sorted(collect_tuples(result, "time", "total", "greatest", "least"))
    assert actual == [compute_expected(*row) for row in rows]


def test_key_with_few_wide_rows_is_split_into_blocks(spark, configure, monkeypatch):
    configure(NO_COALESCE_CONFIG)
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", 100)
    df = spark.range(50).selectExpr("id DIV 50 AS key", "id AS time")
    time = F.col("time")
    total = RunningAggregate.total(F.lit(1))
    result = with_running(
        df, ["key"], ["time"], F.floor(time / 5), weight=time, total=total
    )
    rows = collect_tuples(result.select("time", "total", F.spark_partition_id()))
    assert sorted(row[:2] for row in rows) == [(i, i + 1) for i in range(50)]
    assert len({partition_id for *_, partition_id in rows}) > 2


def test_global_row_number_spreads_duplicate_keys_across_partitions(spark, configure):
    configure(NO_COALESCE_CONFIG)
    keys = (
        ["m"] * 600
        + [None] * 20
        + [f"{letter}{n}" for letter in "az" for n in range(150)]
    )
    result = with_global_row_number(
        create_df(spark, [(key,) for key in keys], "key STRING"), ["key"], "line"
    )

    sorted_keys = sorted(keys, key=lambda key: (key is None, key))
    assert collect_tuples(result, "line", "key") == list(enumerate(sorted_keys, 1))
    key_partitions_df = result.select("key", F.spark_partition_id()).distinct()
    assert key_partitions_df.filter("key = 'm'").count() > 2


def test_salted_join_spreads_key_skewed_on_both_sides(spark, configure, monkeypatch):
    configure(NO_COALESCE_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 2)
    rows = list(enumerate(["hot"] * 60 + ["a", "a", "b", None]))
    left_df, right_df = (
        create_df(spark, rows, f"{id_col} LONG, key STRING") for id_col in ("x", "y")
    )
    joined_df = joins.salted_join(left_df, right_df, ["key"])

    expected = [
        (x, y)
        for x, left_key in rows
        for y, right_key in rows
        if left_key and left_key == right_key
    ]
    assert sorted(collect_tuples(joined_df, "x", "y")) == expected
    partition_sizes = collect_tuples(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < len(expected) / 2


def test_range_counts_include_start_and_exclude_stop(spark):
    rng = random.Random(2)
    timestamps = [
        at("10 10:00:00") + timedelta(minutes=20 * step) for step in range(15)
    ]
    events = [
        (rng.choice("aab"), rng.choice(timestamps), rng.randint(1, 3))
        for _ in range(30)
    ]
    ranges = [
        (rng.choice("abc"), *sorted(rng.choices(timestamps, k=2))) for _ in range(40)
    ]
    result = count_requests_in_ranges(
        create_df(spark, events, "shop_no STRING, time TIMESTAMP_NTZ, requests LONG"),
        create_df(
            spark, ranges, "shop_no STRING, start TIMESTAMP_NTZ, stop TIMESTAMP_NTZ"
        ),
        with_first=True,
    )

    def compute_expected(shop_no, start, stop):
        matches = [
            (time, n)
            for shop, time, n in events
            if shop == shop_no and start <= time < stop
        ]
        return (
            shop_no,
            start,
            stop,
            sum(n for _, n in matches),
            min(matches)[0] if matches else None,
        )

    actual = collect_tuples(
        result, "shop_no", "start", "stop", "requests", "first_time"
    )
    assert sorted(actual, key=str) == sorted(
        (compute_expected(*row) for row in ranges), key=str
    )


def test_connected_components_handles_long_chain_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 10)
    chain = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(120)]
    star = [(f"s{n}", "hub") for n in range(60)]
    edges_df = create_df(
        spark,
        [*chain, *star, ("lone", "lone"), ("", "x")],
        "source STRING, target STRING",
    )

    components = defaultdict(list)
    for node, component in graphs.connected_components(
        edges_df.repartition(8)
    ).collect():
        components[component].append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, star)
    ]
    assert sorted(map(sorted, components.values())) == sorted(
        [*expected, ["lone"], ["", "x"]]
    )
