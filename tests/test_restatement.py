from __future__ import annotations

import pytest

from listinglens import sql_definitions
from listinglens.plans.load import restatement
from listinglens.plans.load.restatement import REPORT_COLUMNS, restate_late_days
from listinglens.sources.schemas import RECORD_COLUMNS
from tests.builders import list_data_files, jan, line, request, collect_tuples
from tests.sql_checks import connect

NOON_REQUEST = request("10 12:00:00", [7])


def fetch_report_metrics(connection):
    return {
        (report, day, title): value
        for report in REPORT_COLUMNS
        for day, title, value in connection.sql(
            sql_definitions.definition(report)
        ).fetchall()
    }


def fetch_metrics_before_and_after(data_dir):
    join_condition = " AND ".join(
        f"f.{name} IS NOT DISTINCT FROM l.{name}" for name in RECORD_COLUMNS
    )
    with connect(data_dir) as connection:
        before = fetch_report_metrics(connection)
        connection.execute(
            "CREATE TABLE merged AS FROM request_log UNION ALL BY NAME"
            f" FROM ({sql_definitions.definition('stream_land_feed')}) f"
            f" ANTI JOIN request_log l ON {join_condition};"
            "CREATE OR REPLACE VIEW request_log AS FROM merged"
        )
        return before, fetch_report_metrics(connection)


@pytest.fixture
def one_late_request(data):
    data.add("request_log", [NOON_REQUEST, request("11 12:00:00", env="TEST")])
    late_request = request("10 12:00:00.500")
    # The last line is intentionally truncated.
    data.add(
        "log_feed",
        [
            line(1, NOON_REQUEST),
            line(2, late_request),
            line(3, late_request),
            line(4, '{"log_date":'),
        ],
    )
    return data


def totals(changes_df):
    return collect_tuples(
        changes_df.filter("report = 'peak_rps' AND title = 'Total'").drop(
            "report", "title"
        )
    )


def test_restates_only_days_with_new_rows(spark, one_late_request, out_dir):
    def run_restatement():
        return totals(restate_late_days(spark, one_late_request.path, out_dir))

    assert run_restatement() == [(jan(10), "changed", 1, 2)]
    assert collect_tuples(
        spark.read.parquet(f"{out_dir}/restated_load/quarantine"), "line_id"
    ) == [(4,)]
    files_before = list_data_files(out_dir)
    assert (
        run_restatement() == [(jan(10), "changed", 1, 2)]
        and list_data_files(out_dir) == files_before
    )

    new_requests = [request("11 09:00:00"), request("12 09:00:00", env="TEST")]
    one_late_request.add(
        "log_feed", [line(5, new_requests[0]), line(6, new_requests[1])]
    )
    assert sorted(run_restatement()) == [
        (jan(11), "changed", None, 1),
        (jan(12), "new", None, None),
    ]
    assert {file.parent.name for file in files_before - list_data_files(out_dir)} == {
        "day=2024-01-11"
    }


def test_restart_after_report_overwrite_preserves_previous_values(
    spark, one_late_request, out_dir, monkeypatch
):
    original_record = restatement.ProgressJournal.record

    def fail_before_recording_days(journal, steps):
        if "late rows" in steps[0]:
            raise InterruptedError
        original_record(journal, steps)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(restatement.ProgressJournal, "record", fail_before_recording_days)
        restate_late_days(spark, one_late_request.path, out_dir)
    changes_df = restate_late_days(spark, one_late_request.path, out_dir)
    assert totals(changes_df) == [(jan(10), "changed", 1, 2)]
