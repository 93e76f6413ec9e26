from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listinglens import presets
from listinglens.catalog import all_jobs
from listinglens.cli import build_parser, main
from listinglens.sources.tables import read_log, read_table
from listinglens.vocabulary import SUPPORT_HEADINGS
from tests.builders import at, list_data_files, request, shop, collect_tuples

WINDOW_ARGS = ["--start", "2024-01-10 00:00:00", "--end", "2024-01-10 23:59:59"]


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_report_prints_only_requested_days(spark, data, capsys):
    data.add("request_log", [request("10 12:00:00"), request("11 12:00:00")])
    main(["usage_daily", "--data-dir", data.path, "--days", "2024-01-11.."])
    stdout = capsys.readouterr().out
    assert "2024-01-11" in stdout and "2024-01-10" not in stdout


def test_accepts_form_fields_as_options_and_saves_arrays_as_json(spark, data, out_dir):
    data.add("shops", [shop(7), shop(8)])
    data.add("request_log", [request("10 12:00:00", ["{}"])])
    options = [
        "--shop-no",
        "8",
        "--full-list",
        "--save",
        out_dir,
        "--format",
        "csv",
        "--korean",
    ]
    main(["missed_district", "--data-dir", data.path, *WINDOW_ARGS, *options])
    saved_df = spark.read.csv(out_dir, header=True, escape='"')
    assert collect_tuples(saved_df, "업소번호", "노출업소전체") == [("8", '["{}"]')]


def test_publishing_job_writes_to_out_dir(spark, data, out_dir):
    main(
        [
            "digest_text",
            "--data-dir",
            data.path,
            "--days",
            "2024-01-10",
            "--out-dir",
            out_dir,
        ]
    )
    assert list_data_files(f"{out_dir}/digest_text/report/day=2024-01-10")


def test_reversed_date_range_exits_with_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            ["usage_daily", "--data-dir", "unused", "--days", "2024-01-09..2024-01-01"]
        )
    assert "ends before it starts" in capsys.readouterr().err


def test_invalid_form_exits_with_error(spark, data, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["exposure_any_region", "--data-dir", data.path, *WINDOW_ARGS])
    assert "needs an owner_no or a shop_no" in capsys.readouterr().err


@pytest.mark.parametrize("typo", [["--env", "RELAESE"], ["--logtype", "MarketListing"]])
def test_invalid_menu_choice_exits_with_error(spark, data, capsys, typo):
    with pytest.raises(SystemExit, match="2"):
        main(["exposure_district", "--data-dir", data.path, *WINDOW_ARGS, *typo])
    assert f"is '{typo[1]}'; choose from" in capsys.readouterr().err


@pytest.mark.parametrize(
    "job",
    [
        presets.exposure_any_region,
        presets.exposure_detail,
        presets.exposure_district,
        presets.exposure_neighborhood,
        presets.trend_district,
        presets.trend_type_market,
    ],
)
def test_all_audit_and_demand_report_columns_have_headings(spark, data, job):
    assert set(job(spark, data.path).columns) <= SUPPORT_HEADINGS.keys()


def test_jobs_run_on_catalog_tables_with_different_names_and_types(
    spark, data, tmp_path
):
    data.add("shops", [shop(7)])
    data.add(
        "request_log", [request("10 12:00:00", [5, 7]), request("11 12:00:00", [7])]
    )
    column_overrides = {
        "log_dt": F.col("log_dt").cast("string"),
        "log_date": F.concat(F.col("log_date").cast("string"), F.lit("Z")).cast(
            "timestamp"
        ),
        "host": F.lit("a"),
    }
    spark.sql(f"CREATE DATABASE listing LOCATION '{tmp_path}/listing'")
    log_df = read_log(spark, data.path).withColumns(column_overrides)
    log_df.write.partitionBy("log_dt").saveAsTable("listing.api_log")
    for name in ("shops", "codes"):
        read_table(spark, data.path, name).write.saveAsTable(f"listing.{name}")

    def run_job(job, *options):
        source = "catalog:listing,request_log=listing.api_log"
        main([job, "--data-dir", source, "--save", f"{tmp_path}/{job}", *options])
        return spark.read.parquet(f"{tmp_path}/{job}")

    assert collect_tuples(
        run_job("exposure_district", *WINDOW_ARGS), "local_ts", "rank"
    ) == [(at("10 12:00:00"), 2)]
    assert collect_tuples(
        run_job("late_filing_profile", "--days", "2024-01-11"), "requests"
    ) == [(1,)]
    assert run_job("stream_minute_load").count() == 2


def test_read_helpers_are_not_registered_as_jobs():
    assert not [name for name in all_jobs() if name.startswith("read_")]
