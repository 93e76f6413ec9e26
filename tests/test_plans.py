"""Test the physical plan properties that the jobs need to scale to a large log."""

from __future__ import annotations

import random
import re
import string
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from listinglens import presets
from listinglens.operators import dimensions, filing, joins
from listinglens.operators.feed import append_new_records, parse_lines
from listinglens.operators.verdicts import verdicts
from listinglens.periods import DayRange
from listinglens.plans.audits.district import build_district_audit
from listinglens.plans.ingest.landing import land_log_feed
from listinglens.plans.ingest.rewrites import compact_log
from listinglens.plans.load.peaks import peak_rps
from listinglens.plans.quality.checks import late_filing_profile
from listinglens.plans.ranking.ads import ad_kind_rank_profile
from listinglens.sources import time_index
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.tables import read_log, read_table, read_tables
from listinglens.vocabulary import MARKET_LISTING
from tests.builders import (
    DataFolder,
    at,
    make_request_body,
    list_data_files,
    jan,
    line,
    request,
    shop,
)
from tests.metrics import measuring, get_explain_output


@pytest.fixture
def partitioned(spark, data, sample_dir):
    """Write two days of the log partitioned by day and hour, as it would be on a cluster."""
    log_df = read_log(spark, sample_dir).filter(
        "log_dt >= '2024-01-27' AND log_hour IN (12, 20)"
    )
    log_dir = str(data.folder("request_log"))
    log_df.write.partitionBy("log_dt", "log_hour").mode("append").parquet(log_dir)
    return data.path


def test_time_window_prunes_partitions_and_pushes_down_filters(spark, partitioned):
    requests_df = presets.LUNCH_HOURS_FORM.requests(
        read_log(spark, partitioned), MARKET_LISTING
    )
    plan = get_explain_output(requests_df, "formatted")
    [partition_filters] = re.findall(r"PartitionFilters: .*log_dt.*", plan)
    assert ">= 2024-01-15" in partition_filters and re.search(
        r"log_hour#\d+ <= 13", partition_filters
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(env,RELEASE\).*GreaterThanOrEqual\(log_date", plan
    )


def test_trend_pushes_down_filters_and_prunes_resultshops_column(spark, partitioned):
    plan = get_explain_output(presets.trend_province(spark, partitioned), "formatted")
    assert re.search(r"PartitionFilters: .*>= 2024-01-13", plan)
    assert "EqualTo(servicetype,MARKET)" in plan and "resultshops" not in plan


def test_all_peak_levels_share_one_column_pruned_scan(spark, partitioned):
    plan = get_explain_output(
        peak_rps(spark, partitioned, presets.TRAINING_DAYS), "formatted"
    )
    [read_schema] = re.findall(r"ReadSchema: .*", plan)
    assert "request:" not in read_schema and "resultshops" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        presets.exposure_district,
        presets.exposure_any_region,
        presets.exposure_neighborhood,
    ],
)
def test_audits_use_only_equi_joins_and_no_python_udfs(spark, sample_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_explain_output(job(spark, sample_dir))
    )


def test_filters_on_parsed_fields_do_not_reparse_json(spark, sample_dir):
    plan = get_explain_output(ad_kind_rank_profile(spark, sample_dir))
    assert plan.count("from_json(") == 2


@pytest.mark.parametrize(("limit", "broadcasts"), [(1_000_000, 3), (10, 0)])
def test_regions_are_broadcast_only_when_code_table_is_small(
    spark, sample_dir, monkeypatch, configure, limit, broadcasts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_CODES", limit)
    codes_df = read_table(spark, sample_dir, "codes")
    enriched_df = dimensions.with_segment(read_log(spark, sample_dir), codes_df)
    plan = get_explain_output(enriched_df)
    assert plan.count("BroadcastHashJoin") == broadcasts
    assert ("hashpartitioning" in plan) == (broadcasts == 0)


@pytest.mark.parametrize("rule", dimensions.RegionRule)
def test_per_level_region_joins_match_flattened_hierarchy_join(spark, sample_dir, rule):
    codes_df = read_table(spark, sample_dir, "codes")
    requests_df = codes_df.select(
        F.col("main_cd").alias("list"), codes_df.det_cd.alias("neighborhood_cd")
    )
    actual_df = dimensions.join_regions(requests_df, codes_df, rule)
    expected_df = requests_df.join(
        dimensions.regions(codes_df, rule), "neighborhood_cd"
    )
    sort_keys = [(name, "ascending") for name in expected_df.columns]
    actual, expected = (
        df.toArrow().sort_by(sort_keys).to_pydict() for df in (actual_df, expected_df)
    )
    assert actual_df.columns == expected_df.columns and actual == expected
    assert max(actual["region_copies"]) > 1


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_skewed_segment_is_spread_across_partitions_and_joined_once(
    spark, data, configure, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        }
    )
    data.add("shops", [*map(shop, range(1, 501)), shop(501, ct_cd="2")])
    burst = [
        request(at("10 12:00:00") + timedelta(milliseconds=n), [1])
        for n in range(4_000)
    ]
    sparse_times = (at("02 00:00:00") + timedelta(minutes=n) for n in range(20_000))
    data.add(
        "request_log",
        [
            *burst,
            *(
                request(t, [2], request=make_request_body(category=2))
                for t in sparse_times
            ),
        ],
    )
    tables = read_tables(spark, data.path, "request_log", "shops", "codes")
    join = build_district_audit(*tables, presets.FOUR_WEEK_FORM).pairing()
    pair_count = 2_020_000

    by_shop_df = join.in_shop_order(verdicts, ["shop_no"], [])
    for df in (join.pairs(), by_shop_df, join.in_time_order(verdicts)):
        with measuring(spark) as metrics:
            partition_sizes = dict(
                df.groupBy(F.spark_partition_id()).count().collect()
            ).values()
        assert (
            sum(partition_sizes) == pair_count and max(partition_sizes) < pair_count / 3
        )
        assert (
            "rangepartitioning" not in get_explain_output(df)
            and metrics.rows_shuffled < 1.1 * pair_count
        )
    assert not broadcast_bytes or metrics.rows_shuffled < 0.1 * pair_count


def test_day_query_skips_unrelated_files_and_includes_late_arrivals(spark, data):
    def measure_profile():
        with measuring(spark) as metrics:
            rows = late_filing_profile(
                spark, data.path, DayRange.single(jan(3))
            ).collect()
        return sum(row.requests for row in rows), metrics.rows_read

    for day in range(1, 29):
        data.add("request_log", [request(f"{day:02d} 12:00:00")] * 1_000)
    assert measure_profile()[0] == 1_000
    assert measure_profile() == (1_000, pytest.approx(1_000, abs=100))

    data.add("request_log", [request("03 23:59:59.999", log_dt=jan(28))])
    assert measure_profile() == (1_001, pytest.approx(1_000, abs=100))

    first_file, _, third_file, *_ = sorted(list_data_files(data.folder("request_log")))
    first_file.write_bytes(third_file.read_bytes())
    assert measure_profile()[0] == 2_001


def test_replaced_files_are_removed_from_time_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        time_index, "shared_dir", lambda spark: str(tmp_path / "shared")
    )
    data = DataFolder(tmp_path / "a log")
    for day in (1, 2, 3):
        data.add("request_log", [request(f"{day:02d} 12:00:00")] * day)
    late_filing_profile(spark, data.path, DayRange.single(jan(3)))
    first_file, _, third_file = sorted(list_data_files(data.folder("request_log")))
    third_file.replace(first_file)
    [row] = late_filing_profile(spark, data.path, DayRange.single(jan(3))).collect()
    snapshots = sorted((tmp_path / "shared").rglob("0*.json"))
    assert row.requests == 3
    assert [len(path.read_text().splitlines()) for path in snapshots] == [3, 2]


def test_merge_scans_only_files_with_matching_request_dates(spark, out_dir, data):
    for day in range(1, 29):
        data.add("request_log", [request(f"{day:02d} 12:00:00")] * 1_000)
    data.add("request_log", [request("03 13:00:00", log_dt=jan(29))])
    data.add("log_feed", [line(1, request("03 13:00:00"))])
    log_table = PartitionedTable(spark, out_dir, LOG_SCHEMA, ["log_dt"])
    log_table.replace(read_log(spark, data.path))
    parsed_df = parse_lines(read_table(spark, data.path, "log_feed"))
    for _ in range(2):
        with measuring(spark) as metrics:
            append_new_records(log_table, parsed_df, misfiled=True)
    assert metrics.rows_read < 1_100 and log_table.read().count() == 28_001


@pytest.mark.parametrize("job", [compact_log, land_log_feed])
def test_log_writes_shuffle_full_rows_once(spark, data, monkeypatch, job):
    monkeypatch.setattr(filing, "ROWS_PER_LANE", 50)
    # Use random letters for the request bodies so shuffle compression cannot shrink them.
    bodies = [
        "".join(random.Random(n).choices(string.ascii_letters, k=2_000))
        for n in range(500)
    ]
    rows = [request("10 12:00:00", request=body) for body in bodies]
    data.add("request_log", rows)
    data.add("log_feed", [line(*indexed_row) for indexed_row in enumerate(rows)])
    with measuring(spark) as metrics:
        job(spark, data.path)
    assert metrics.bytes_shuffled == pytest.approx(500 * 2_000, rel=0.3)
