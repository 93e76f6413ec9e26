from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from listinglens.plans.load import retention
from listinglens.plans.load.retention import ArchiveMismatchError, LogRetentionManager
from listinglens.sources import filesystem
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.tables import read_log
from tests.builders import list_data_files, jan, request, collect_tuples
from tests.metrics import measuring


def count_rows(df) -> Counter:
    return Counter(map(str, collect_tuples(df)))


@pytest.fixture
def original(spark, data):
    rows = [
        request(f"{day:02d} 12:00:00", [day])
        for day in (1, 2, 3, 20)
        for _ in range(500)
    ]
    data.add(
        "request_log", [*rows, {"log_dt": jan(2)}, request("04 12:00:00", env="TEST")]
    )
    return read_log(spark, data.path)


@pytest.fixture
def log(spark, original, out_dir):
    manager = LogRetentionManager(spark, out_dir)
    manager.start_from(original)
    return manager


def test_archiving_expired_days_preserves_rows_and_reports(
    spark, log, original, out_dir
):
    reports_before = count_rows(log.load_reports())
    files_before = list_data_files(f"{out_dir}/live")
    assert log.retire(jan(17)) == [jan(1), jan(2)]
    assert log.retire(jan(17)) == []
    assert log.retire(jan(17), keep_days=12) == [jan(3), jan(4)]
    assert count_rows(log.archive()) == count_rows(
        original.filter("log_dt < '2024-01-05'")
    )
    assert count_rows(log.live()) == count_rows(
        original.filter("log_dt = '2024-01-20'")
    )
    assert list_data_files(f"{out_dir}/live") == files_before
    assert set(map(Path, log.released_files())) == {
        f for f in files_before if "=2024-01-20" not in str(f)
    }
    with measuring(spark) as metrics:
        assert count_rows(log.load_reports()) == reports_before
    assert metrics.rows_read < 600


def test_late_row_for_archived_day_is_archived_on_next_run(log, original):
    log.retire(jan(17))
    log.append(original.filter("log_dt = '2024-01-01'").limit(1))
    reports = count_rows(log.load_reports())
    assert str(("peak_rps", jan(1), "Total", 501)) in reports
    assert log.retire(jan(17)) == [jan(1)] and count_rows(log.load_reports()) == reports
    first_day_df = log.stored_rows().filter("day = '2024-01-01'")
    assert collect_tuples(first_day_df, "title", "figure") == [("archive", 501)]


@pytest.mark.parametrize("before", ["the check", "the commit"])
def test_restart_after_failure_does_not_lose_or_duplicate_rows(
    log, original, monkeypatch, before
):
    original_write_new = filesystem.write_new

    def raise_interrupted(*args):
        raise InterruptedError

    def fail_on_commit_marker(spark, path, content):
        (original_write_new if content else raise_interrupted)(spark, path, content)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        if before == "the check":
            patch.setattr(retention, "_check_equal_days", raise_interrupted)
        patch.setattr(filesystem, "write_new", fail_on_commit_marker)
        log.retire(jan(17))
    assert log.archive().isEmpty() and count_rows(log.live()) == count_rows(original)

    log.start_from(original)
    assert log.retire(jan(17)) == [jan(1), jan(2)]
    assert count_rows(log.live()) + count_rows(log.archive()) == count_rows(original)
    assert collect_tuples(log.summary().agg(F.sum("requests"))) == [(1_001,)]


def test_archive_mismatch_leaves_rows_in_live_table(log, original, monkeypatch):
    original_append = PartitionedTable.append

    def append_corrupted(table, df, regroup):
        # Simulate a corrupted copy: same row count, different request bodies.
        corrupted_body = F.when(F.col("log_dt") == jan(2), "{}").otherwise(
            F.col("request")
        )
        original_append(table, df.withColumn("request", corrupted_body), regroup)

    monkeypatch.setattr(PartitionedTable, "append", append_corrupted)
    with pytest.raises(ArchiveMismatchError, match="on 2024-01-02$"):
        log.retire(jan(17))
    assert log.released_files() == [] and count_rows(log.live()) == count_rows(original)
