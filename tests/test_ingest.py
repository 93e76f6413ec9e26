"""Tests for landing, merge and upsert jobs. The malformed feed lines are synthetic test data."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listinglens.periods import DayRange
from listinglens.plans.exposure.scorecards import shop_exposure_daily
from listinglens.plans.ingest import landing, rewrites, shops
from listinglens.plans.quality.checks import log_quality_daily
from listinglens.sources.schemas import SchemaMismatchError
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_log
from tests.builders import (
    UTC_OFFSET,
    DataFolder,
    at,
    list_data_files,
    jan,
    line,
    request,
    shop,
    collect_tuples,
    update,
)

LUNCH = request("10 12:00:00", [7])
DINNER = request("11 19:00:00", [7])


def test_landing_rerun_appends_only_new_lines(spark, data, out_dir):
    def run_landing():
        outcomes_df = landing.land_log_feed(spark, data.path, out_dir)
        return [
            status
            for _, status in sorted(collect_tuples(outcomes_df, "line_id", "status"))
        ]

    data.add("log_feed", [line(2, LUNCH), line(1, LUNCH), line(3, "{oops")])
    assert run_landing() == ["landed", "repeat", "not_json"]
    files_before = list_data_files(out_dir)
    assert (
        run_landing() == ["landed", "repeat", "not_json"]
        and list_data_files(out_dir) == files_before
    )

    data.add("log_feed", [line(4, LUNCH), line(5, request("10 12:30:00"))])
    assert run_landing() == ["landed", "repeat", "not_json", "repeat", "landed"]
    partition_df = spark.read.parquet(
        f"{out_dir}/landed_feed/log/log_dt=2024-01-10/log_hour=12"
    )
    assert sorted(collect_tuples(partition_df, "line_id")) == [(1,), (5,)]
    quarantine_df = spark.read.parquet(f"{out_dir}/landed_feed/quarantine")
    assert collect_tuples(quarantine_df.filter("line_id = 3"), "payload", "reason") == [
        ("{oops", "not_json")
    ]


def test_landing_recovers_from_interruption_between_table_writes(
    spark, data, out_dir, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    data.add("log_feed", [line(1, LUNCH), line(2, None)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "append_new_lines", raise_interrupted)
        landing.land_log_feed(spark, data.path, out_dir)
    outcomes_df = landing.land_log_feed(spark, data.path, out_dir)
    assert sorted(collect_tuples(outcomes_df, "line_id", "status")) == [
        (1, "landed"),
        (2, "not_json"),
    ]


def test_detects_missing_and_duplicate_lines(spark):
    feed_df = spark.range(3).toDF("line_id")
    outcomes_df = spark.range(2).union(spark.range(1)).toDF("line_id")
    with pytest.raises(landing.UnaccountedLinesError, match="2 lines"):
        landing.validate_line_outcomes(feed_df, outcomes_df)


def test_merge_matches_rows_in_wrong_partition_and_preserves_other_days(
    spark, data, out_dir
):
    def run_merge():
        counts_df = landing.merge_feed_into_log(spark, data.path, out_dir)
        return sorted(collect_tuples(counts_df, "log_dt", "rows_before", "inserted"))

    data.add("request_log", [LUNCH | {"log_dt": jan(25)}] * 2)
    data.add("log_feed", [line(1, LUNCH), line(2, "{oops")])
    assert run_merge() == [(jan(25), 2, 0)]
    files_before = list_data_files(f"{out_dir}/merged_log/log")

    data.add("log_feed", [line(3, DINNER), line(4, DINNER)])
    assert run_merge() == [(jan(11), 0, 1), (jan(25), 2, 0)]
    assert run_merge() == [(jan(11), 1, 0), (jan(25), 2, 0)]
    assert files_before == list_data_files(
        f"{out_dir}/merged_log/log/log_dt=2024-01-25"
    )
    assert collect_tuples(
        spark.read.parquet(f"{out_dir}/merged_log/quarantine"), "line_id"
    ) == [(2,)]


def test_compaction_is_idempotent(spark, data, tmp_path, out_dir):
    late_row = LUNCH | {"log_dt": jan(12), "log_hour": None}
    data.add(
        "request_log",
        [LUNCH, late_row, request("10 12:00:00", []), request("10 12:00:00", None)],
    )
    counts_df = rewrites.compact_log(spark, data.path, out_dir=out_dir)
    assert collect_tuples(counts_df) == [(jan(10), 12, 4, 1, 3)]

    (tmp_path / "request_log.parquet").symlink_to(f"{out_dir}/compacted_log")
    assert collect_tuples(rewrites.compact_log(spark, str(tmp_path))) == [
        (jan(10), 12, 3, 0, 3)
    ]


def test_single_day_compaction_includes_late_arriving_rows(spark, data):
    late_row = LUNCH | {"log_dt": jan(12)}
    null_timestamp_row = LUNCH | {"log_date": None}
    data.add(
        "request_log",
        [LUNCH, late_row, null_timestamp_row, DINNER | {"log_dt": jan(10)}],
    )
    counts_df = rewrites.compact_log(spark, data.path, DayRange.single(jan(10)))
    assert collect_tuples(counts_df) == [(jan(10), 12, 3, 1, 2)]


def test_migration_validation_fails_on_missing_rows(spark, data):
    data.add("request_log", [LUNCH, DINNER])
    log_df = read_log(spark, data.path)
    written_df = log_df.filter("log_hour = 12").withColumn("log_format", F.lit("json"))
    with pytest.raises(
        rewrites.RowCountMismatchError, match="-1 json rows on 2024-01-11"
    ):
        rewrites.validate_daily_counts(written_df, json=log_df)


def test_stale_updates_do_not_overwrite_or_restore_deleted_rows(
    spark, tmp_path, out_dir
):
    def run_upsert(name, updates):
        data = DataFolder(tmp_path / name)
        data.add("shops", [shop(1), shop(2), shop(3)])
        data.add("shop_updates", updates)
        shops_df = shops.shops_upsert(spark, data.path, out_dir)
        return sorted(collect_tuples(shops_df, "shop_no", "shop_nm", "last_update_id"))

    newer_updates = [
        update(8, "12 10:00:00", 1, shop_nm=None),
        update(9, "12 10:00:00", 2, "D"),
    ]
    stale_updates = [
        update(7, "12 10:00:00", 1, shop_nm="Stale"),
        update(10, "11 10:00:00", 2),
    ]
    expected = [("1", None, 8), ("3", "Shop 3", None)]
    assert run_upsert("newer", newer_updates) == expected
    assert run_upsert("older", stale_updates) == expected
    assert run_upsert("again", newer_updates) == expected


def test_history_skips_noop_updates_and_has_gap_after_delete(spark, data):
    data.add("shops", [shop(1)])
    change_types = {
        "10 00:00:00": "U",
        "11 00:00:00": "D",
        "12 00:00:00": "D",
        "13 00:00:00": "U",
    }
    data.add(
        "shop_updates",
        [update(n, ts, 1, change_types[ts]) for n, ts in enumerate(change_types)],
    )
    history_df = shops.shop_history(spark, data.path)
    assert sorted(collect_tuples(history_df, "version", "valid_from", "valid_to")) == [
        (1, None, at("11 00:00:00") - UTC_OFFSET),
        (2, at("13 00:00:00") - UTC_OFFSET, None),
    ]


def test_versioned_output_skips_incomplete_version(spark, tmp_path):
    table = VersionedOutput(spark, str(tmp_path))
    df = spark.range(3)
    table.write(df)
    (tmp_path / "v000002").mkdir()
    assert table.read(df.schema).count() == 3
    assert table.next_path().endswith("v000003")


def test_scorecard_rerun_with_empty_result_clears_partition(spark, tmp_path, out_dir):
    def publish(name, shop_rows, *days):
        data = DataFolder(tmp_path / name)
        data.add("request_log", [LUNCH, DINNER])
        data.add("shops", shop_rows)
        return shop_exposure_daily(spark, data.path, *days, out_dir=out_dir)

    assert publish("open", [shop(7)]).count() == 2
    assert publish(
        "blocked", [shop(7, block_yn="Y")], DayRange.single(jan(10))
    ).isEmpty()
    stored_df = spark.read.parquet(f"{out_dir}/shop_scorecards").dropna(
        subset=["shop_no"]
    )
    assert collect_tuples(stored_df, "log_dt") == [(jan(11),)]


def test_quality_report_lists_all_schema_mismatches(spark, data):
    drifted_table = pa.table({"log_dt": ["2024-01-10"], "trace_id": [1]})
    pq.write_table(drifted_table, data.folder("request_log") / "part-0.parquet")
    with pytest.raises(SchemaMismatchError) as exc_info:
        log_quality_daily(spark, data.path)
    for mismatch in (
        "log_dt is string, expected date",
        "env is missing",
        "trace_id is bigint",
    ):
        assert mismatch in str(exc_info.value)
