"""Test that request-shop pairs sort across partitions and are counted without materialization."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from listinglens import presets
from listinglens.operators import batches, joins, ordering, pairing, verdicts
from listinglens.operators.audit import Audit
from listinglens.operators.pairing import RequestShopJoin
from tests.builders import at, collect_tuples
from tests.metrics import measuring, get_explain_output

NAMES = [None, "", "A", "Aa", "Aaaab", "Aaaaa", "식당", "😀", "\uffff"]


def nulls_last(row):
    return [(value is None, value) for value in row]


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("shop_count", [2, 30])
def test_shop_and_time_order_hold_across_partitions(
    spark, monkeypatch, configure, is_large, shop_count
):
    monkeypatch.setattr(pairing, "MIN_PAIRS_PER_TASK", 10)
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", 1)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(shop_count)
    timestamps = [
        at("10 23:55:00") + timedelta(seconds=rng.randrange(30) ** 2)
        for _ in range(400)
    ]
    requests = [
        (rng.randrange(3), rng.choice("xxxyz"), timestamp) for timestamp in timestamps
    ]
    shops = [(i % 2, rng.choice(NAMES), str(i)) for i in range(shop_count)]
    join = RequestShopJoin.of(
        spark.createDataFrame(
            requests, "segment INT, region STRING, local_ts TIMESTAMP_NTZ"
        ),
        spark.createDataFrame(shops, "segment INT, shop_nm STRING, shop_no STRING"),
        ["segment"],
    )
    pairs = [
        (*shop[1:], *row[1:]) for row in requests for shop in shops if row[0] == shop[0]
    ]
    assert join.tasks == 8

    by_shop_df = join.in_shop_order(lambda df: df, ["shop_nm", "shop_no"], ["region"])
    expected = sorted(pairs, key=nulls_last)
    assert (
        collect_tuples(by_shop_df, "shop_nm", "shop_no", "region", "local_ts")
        == expected
    )
    by_time_df = join.in_time_order(lambda df: df, "region", "shop_no")
    expected = sorted((time, region, shop_no) for _, shop_no, region, time in pairs)
    assert collect_tuples(by_time_df, "local_ts", "region", "shop_no") == expected


def test_small_audit_sorts_pairs_by_single_numeric_key(spark, monkeypatch):
    monkeypatch.setattr(pairing, "MIN_PAIRS_PER_TASK", 10)
    rng = random.Random(5)
    shops = [(i % 2, f"{i:02d}") for i in range(40)]
    timestamps = [at("10 12:00:00"), at("10 12:00:01")]
    offsets = [None, 0, 25]
    requests = [
        tuple(map(rng.choice, ([0, 0, 1], NAMES[1:], timestamps, offsets)))
        for _ in range(300)
    ]
    schema = "segment INT, region STRING, local_ts TIMESTAMP_NTZ, page_offset INT"
    result = RequestShopJoin.of(
        spark.createDataFrame(requests, schema),
        spark.createDataFrame(shops, "segment INT, shop_no STRING"),
        ["segment"],
    ).in_shop_order(lambda df: df, ["shop_no"], ["region"], "page_offset")
    pairs = [
        (shop[1], *row[1:]) for row in requests for shop in shops if row[0] == shop[0]
    ]
    expected = sorted(pairs, key=nulls_last)
    assert (
        collect_tuples(result, "shop_no", "region", "local_ts", "page_offset")
        == expected
    )
    assert re.search(r"Sort \[place#\w+ ASC NULLS LAST\]", get_explain_output(result))


def test_shop_keys_with_common_prefix_are_sorted_in_multiple_blocks(spark, monkeypatch):
    def spy_with_running(df, keys, order, block, **kwargs):
        block_sizes.extend(row["count"] for row in df.groupBy(block).count().collect())
        return ordering.with_running(df, keys, order, block, **kwargs)

    monkeypatch.setattr(pairing, "with_running", spy_with_running)
    monkeypatch.setattr(pairing, "MIN_PAIRS_PER_TASK", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_WINDOW", 1)
    block_sizes = []
    shop_names = [f"Golden Kitchen branch {i}" for i in range(4_000)]
    result = RequestShopJoin.of(
        spark.createDataFrame(
            [(0, at("10 12:00:00"))], "segment INT, local_ts TIMESTAMP_NTZ"
        ),
        spark.createDataFrame(
            [(0, name) for name in shop_names], "segment INT, shop_nm STRING"
        ),
        ["segment"],
    ).in_shop_order(lambda df: df, ["shop_nm"], [])
    assert collect_tuples(result, "shop_nm") == [(name,) for name in sorted(shop_names)]
    assert max(block_sizes) < len(shop_names) / 3


def test_counts_ten_billion_pairs_without_materializing_them(spark):
    base_df = spark.range(100_000).withColumn(
        "neighborhood_cd", F.floor(F.col("id") / 100_000)
    )
    shop_no = F.col("id").cast("string")
    requests_df = base_df.withColumns(
        {"local_ts": F.col("id"), "shop_ids": F.array(shop_no)}
    )
    shops_df = base_df.withColumn("shop_no", shop_no).drop("id")
    audit = Audit(lambda: requests_df, shops_df, ["neighborhood_cd"])
    counts = Counter(
        collect_tuples(audit.verdict_counts("rank"), "shown", "rank", "requests")
    )
    assert counts == {("O", 1, 1): 100_000, ("X", -99, 99_999): 100_000}
    assert collect_tuples(audit.sizes().agg(F.sum("requests"))) == [(10**10,)]


@pytest.mark.parametrize("max_ties", [verdicts.MAX_TIES_IN_ONE_TASK, 20])
def test_tied_requests_merge_identically_under_any_partitioning(
    spark, monkeypatch, max_ties
):
    monkeypatch.setattr(verdicts, "MAX_TIES_IN_ONE_TASK", max_ties)
    monkeypatch.setattr(pairing, "MIN_PAIRS_PER_TASK", 10)
    rng = random.Random(1)
    shops = [str(i) for i in range(12)]
    requests = []
    for seconds in [0] * 200 + rng.choices(range(150), k=400):
        shop_ids = rng.choices([None, *shops], k=rng.randrange(5))
        details = [f"{shop_no} at {len(requests) % 7}" for shop_no in shop_ids]
        requests.append(
            (at("10 12:00:00") + timedelta(seconds=seconds), "1101", shop_ids, details)
        )
    hits = defaultdict(list)
    for time, _, shop_ids, details in requests:
        for rank, (shop_no, detail) in enumerate(zip(shop_ids, details), 1):
            hits[time, shop_no].append((rank, detail))
    expected = [
        (time, shop_no, *map(max, zip(*hits.get((time, shop_no), [(-99, None)]))))
        for time in sorted({row[0] for row in requests})
        for shop_no in sorted(shops)
    ]

    array_fields = "shop_ids ARRAY<STRING>, details ARRAY<STRING>"
    schema = f"local_ts TIMESTAMP_NTZ, neighborhood_cd STRING, {array_fields}"
    join = Audit(
        lambda: spark.createDataFrame(requests, schema),
        spark.createDataFrame(
            [(shop_no, "1101") for shop_no in shops], ["shop_no", "neighborhood_cd"]
        ),
        ["neighborhood_cd"],
    ).pairing()
    assert (
        join.requests.groupBy("local_ts").count().agg(F.max("count")).first()[0]
        <= max_ties
    )
    columns = ("local_ts", "shop_no", "rank", "detail")
    by_time_df = join.in_time_order(verdicts.verdicts, "shop_no")
    with measuring(spark) as metrics:
        assert collect_tuples(by_time_df, *columns) == expected
    assert metrics.rows_shuffled <= len(requests)
    by_shop_df = join.in_shop_order(verdicts.verdicts, ["shop_no"], [])
    assert collect_tuples(by_shop_df, *columns) == sorted(
        expected, key=lambda row: row[1]
    )


def test_name_columns_are_attached_after_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(pairing, "MAX_PAIRS_PER_TASK", 100_000)
    long_name = F.concat(
        *(F.sha2(F.concat("id", F.lit(f":{part}")), 512) for part in range(4))
    )
    timestamp = F.lit(at("10 12:00:00").isoformat()).cast("timestamp_ntz")
    base_df = spark.range(400).select("id", long_name, F.col("id") % 1, timestamp)
    requests_df = base_df.toDF("region", "region_nm", "segment", "local_ts")
    shops_df = base_df.toDF("shop_no", "shop_nm", "segment", "unused").drop("unused")
    result = RequestShopJoin.of(requests_df, shops_df, ["segment"]).in_shop_order(
        lambda df: df, ["shop_no"], ["region"], region_names=["region_nm"]
    )
    with measuring(spark) as metrics:
        result.write.format("noop").mode("overwrite").save()
    assert metrics.rows_shuffled >= 160_000 and metrics.bytes_shuffled < 160_000 * 25


def test_pairs_of_high_traffic_regions_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(pairing, "MAX_PAIRS_PER_TASK", 100_000)
    id_col = F.col("id")
    start_ts = F.lit(at("10 12:00:00").isoformat()).cast("timestamp_ntz")
    requests_df = spark.range(2_000).select(
        F.lit(0).alias("segment"),
        (id_col % 4).alias("region"),
        F.timestamp_add("SECOND", id_col, start_ts).alias("local_ts"),
        F.array((id_col % 100).cast("string")).alias("shop_ids"),
    )
    shops_df = (
        spark.range(100)
        .select(F.lit(0), id_col.cast("string"))
        .toDF("segment", "shop_no")
    )
    join = RequestShopJoin.of(requests_df, shops_df, ["segment"])
    result = join.in_shop_order(verdicts.verdicts, ["shop_no"], ["region"])
    with measuring(spark) as metrics:
        shown_counts = Counter(result.select("shown").toArrow()["shown"].to_pylist())
    assert shown_counts == {"O": 2_000, "X": 198_000}
    assert metrics.rows_shuffled < 20_000


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    "job", [presets.exposure_district, presets.exposure_neighborhood]
)
def test_batched_and_unbatched_audits_match(
    spark, sample_dir, monkeypatch, job, broadcast_bytes
):
    def run_audit(min_requests):
        monkeypatch.setattr(pairing, "MIN_REQUESTS_TO_BATCH", min_requests)
        table = job(spark, sample_dir).toArrow()
        sort_keys = table.select(["shop_no", "neighborhood_cd", "local_ts"]).to_pydict()
        return sort_keys, Counter(map(str, table.to_pylist()))

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(batches, "REQUESTS_PER_BATCH", 3)
    monkeypatch.setattr(pairing, "MAX_PAIRS_PER_TASK", 1)
    monkeypatch.setattr(RequestShopJoin, "tasks", 5)
    unbatched = run_audit(min_requests=10**9)
    assert unbatched[1] and run_audit(min_requests=0) == unbatched


@pytest.mark.parametrize(
    ("job", "most_jobs"),
    [
        (presets.exposure_district, 14),
        (presets.missed_district, 14),
        (presets.exposure_any_region, 11),
        (presets.missed_any_region, 11),
    ],
)
def test_audit_checkpoints_requests_once(
    spark, sample_dir, monkeypatch, job, most_jobs
):
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or original_checkpoint(df),
    )
    with measuring(spark) as metrics:
        job(spark, sample_dir).write.format("noop").mode("overwrite").save()
    assert (
        sum("shop_ids" in columns for columns in checkpointed_columns) == 1
        and metrics.jobs <= most_jobs
    )
