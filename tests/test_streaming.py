from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from listinglens.catalog import get_module_jobs
from listinglens.streaming import landing, load, shops, tickets
from listinglens.streaming.runner import LayeredTotals, TriggerConfig
from tests.builders import (
    UTC_OFFSET,
    at,
    list_data_files,
    jan,
    line,
    request,
    shop,
    make_ticket,
    collect_tuples,
)
from tests.metrics import measuring
from tests.odd_tables import generate_edge_case_tables
from tests.sql_checks import assert_matches_definition

STREAMING_JOBS = (
    get_module_jobs(landing)
    | get_module_jobs(load)
    | get_module_jobs(shops)
    | get_module_jobs(tickets)
)


class FailAfterSecondBatch(TriggerConfig):
    """Fail after the second micro-batch is written but before Spark commits it to the checkpoint."""

    def run(self, stream_df, job_dir, on_batch):
        def process_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        super().run(stream_df, job_dir, process_then_fail)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_and_replayed_batches_match_sql_definition(
    spark, tmp_path, out_dir, name
):
    data = generate_edge_case_tables(tmp_path / "data")
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        STREAMING_JOBS[name](
            spark, data.path, out_dir, FailAfterSecondBatch(files_per_batch=1)
        )
    result_df = STREAMING_JOBS[name](
        spark, data.path, out_dir, TriggerConfig(files_per_batch=1)
    )
    assert_matches_definition(result_df.toArrow(), name, data.path)


def test_batches_run_with_adaptive_execution(spark, data, out_dir):
    def record_aqe_setting(batch_df, batch_id):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    aqe_settings = []
    data.add("request_log", [request("10 12:00:00")])
    TriggerConfig().run(
        TriggerConfig().read(spark, data.path, "request_log"),
        out_dir,
        record_aqe_setting,
    )
    assert aqe_settings == ["true"]


def test_running_stream_picks_up_new_files(spark, data, out_dir):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(
            out_dir, "live_minute_load/checkpoint/commits", str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            load.stream_minute_load, spark, data.path, out_dir, TriggerConfig(1)
        )
        try:
            for batch_id in range(2):
                data.add("request_log", [request("10 12:00:00")])
                wait_for_batch(batch_id)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(future.result(), "minute_ts", "requests") == [
        (at("10 12:00:00"), 2)
    ]


def test_late_appearance_retracts_only_alert_in_day_partition(spark, data, out_dir):
    def collect_alerts():
        alerts_df = shops.stream_missing_shop_alerts(spark, data.path, out_dir)
        return sorted(collect_tuples(alerts_df, "day", "missed_requests"))

    data.add("shops", [shop(7)])
    data.add(
        "request_log", [request("10 12:00:00", [5]), request("11 12:00:00", [5])] * 3
    )
    assert collect_alerts() == [(jan(10), 3), (jan(11), 3)]
    unaffected_files = list_data_files(
        f"{out_dir}/live_missing_shops/table/day=2024-01-11"
    )

    data.add("request_log", [request("10 08:00:00", [7], log_dt=jan(12))])
    assert collect_alerts() == [(jan(11), 3)]
    assert unaffected_files == list_data_files(
        f"{out_dir}/live_missing_shops/table/day=2024-01-11"
    )


@pytest.mark.parametrize(
    "name", ["stream_missing_shop_alerts", "stream_ticket_evidence"]
)
def test_batches_without_relevant_rows_produce_no_output(spark, data, name):
    for _ in range(2):
        data.add("request_log", [request("10 12:00:00", [7], env="TEST")])
    assert STREAMING_JOBS[name](
        spark, data.path, pace=TriggerConfig(files_per_batch=1)
    ).isEmpty()


def test_late_rows_shorten_then_remove_gap(spark, data, out_dir):
    def ingest_and_collect_gaps(*timestamps):
        data.add("request_log", map(request, timestamps))
        return collect_tuples(
            load.stream_silence_gaps(spark, data.path, out_dir), "silent_ms"
        )

    assert ingest_and_collect_gaps("10 23:50:00", "11 00:10:00.001") == [(1_200_001,)]
    assert ingest_and_collect_gaps("11 00:00:00") == [(600_001,)]
    assert ingest_and_collect_gaps("11 00:00:00.001") == []


def test_ticket_joins_evidence_regardless_of_arrival_order(spark, data, out_dir):
    def collect_evidence():
        evidence_df = tickets.stream_ticket_evidence(spark, data.path, out_dir)
        return sorted(
            collect_tuples(evidence_df, "ticket_id", "shown_requests", "first_shown")
        )

    ticket_fields = {"opened_at": at("10 12:00:00") - UTC_OFFSET, "shop_no": " 7"}
    data.add("audit_tickets", [make_ticket(1, **ticket_fields)])
    assert collect_evidence() == [(1, 0, None)]

    timestamps = ["10 11:59:59.999", "11 11:59:59.999", "11 12:00:00"]
    data.add("request_log", [request(ts, [7, 7]) for ts in timestamps])
    assert collect_evidence() == [(1, 1, at(timestamps[1]))]

    data.add("audit_tickets", [make_ticket(2, **ticket_fields)])
    assert collect_evidence() == [(1, 1, at(timestamps[1])), (2, 1, at(timestamps[1]))]


def test_late_row_on_empty_day_splits_multi_day_gap(spark, data, out_dir):
    def ingest_and_collect_gaps(*timestamps):
        data.add("request_log", map(request, timestamps))
        gaps_df = load.stream_silence_gaps(spark, data.path, out_dir)
        return sorted(
            (row.silent_from.day, row.silent_to.day) for row in gaps_df.collect()
        )

    assert ingest_and_collect_gaps("05 12:00:00", "20 12:00:00") == [(5, 20)]
    assert ingest_and_collect_gaps("10 12:00:00", "01 12:00:00") == [
        (1, 5),
        (5, 10),
        (10, 20),
    ]


def test_layered_totals_handle_compaction_replays_and_empty_batches(spark, out_dir):
    def make_batch(size):
        return spark.range(size, numPartitions=1).select(
            "id", F.lit(1).cast("long").alias("times")
        )

    totals = LayeredTotals.like(make_batch(0), out_dir, {"times": F.sum})
    batch_sizes = [0, 9, 3, 1, 0, 1, 2]
    for batch_id, size in enumerate(batch_sizes):
        for _ in range(1 + batch_id % 2):
            totals.add(make_batch(size), batch_id)
        processed_sizes = batch_sizes[: batch_id + 1]
        expected = {
            key: sum(key < n for n in processed_sizes)
            for key in range(max(processed_sizes))
        }
        assert dict(totals.read().collect()) == expected


@pytest.mark.parametrize(
    "name",
    [
        "stream_land_feed",
        "stream_shop_last_seen",
        "stream_silence_gaps",
        "stream_ticket_evidence",
    ],
)
def test_small_batch_has_bounded_io_with_large_history(spark, data, out_dir, name):
    interval = (
        timedelta(minutes=15)
        if name == "stream_silence_gaps"
        else timedelta(seconds=20)
    )

    def add_source_rows(ids):
        timestamps = {row_id: at("01 00:00:00") + row_id * interval for row_id in ids}
        rows = {row_id: request(ts, [row_id]) for row_id, ts in timestamps.items()}
        data.add("request_log", rows.values())
        data.add("log_feed", [line(*id_and_row) for id_and_row in rows.items()])
        ticket_fields = {
            "opened_at": timestamps[ids[-1]] - UTC_OFFSET,
            "shop_no": str(ids[-1]),
        }
        data.add("audit_tickets", [make_ticket(ids[-1], **ticket_fields)])

    class InstrumentedTriggerConfig(TriggerConfig):
        def run(self, *args):
            with measuring(spark) as metrics:
                super().run(*args)
            assert 0 < metrics.rows_read < 1_000 and 0 < metrics.rows_written < 300

    for unused_table in ("legacy_log", "shops", "shop_updates"):
        data.add(unused_table, [])
    add_source_rows(range(1, 4_000))
    STREAMING_JOBS[name](spark, data.path, out_dir)
    add_source_rows([4_000])
    result_df = STREAMING_JOBS[name](
        spark, data.path, out_dir, InstrumentedTriggerConfig()
    )
    assert_matches_definition(result_df.toArrow(), name, data.path)
