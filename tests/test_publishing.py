from __future__ import annotations

import csv
import re
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from listinglens import presets, sql_definitions
from listinglens.periods import DayRange
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.load.peaks import peak_rpm
from listinglens.plans.publishing.named_reports import TableNames, catalog_report_run
from listinglens.plans.publishing.sheets import support_sheets_export
from listinglens.sources.named_tables import CatalogDatabase
from listinglens.sources.tables import read_log
from listinglens.vocabulary import SHEET_HEADINGS
from tests.builders import (
    CODES,
    make_request_body,
    list_data_files,
    jan,
    request,
    shop,
    collect_tuples,
)
from tests.metrics import measuring
from tests.odd_tables import generate_edge_case_tables
from tests.sql_checks import connect

FORM = AuditForm("2024-01-10 00:00:00", "2024-01-10 23:59:59")


@pytest.fixture
def names():
    return TableNames(
        f"test_{uuid.uuid4().hex}", log_table="api_log", peaks_table="peaks"
    )


def as_text(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "milliseconds")
    return None if value is None else str(value)


def read_sheet_files(out_dir, sheet):
    for path in sorted(list_data_files(f"{out_dir}/support_sheets/v000001/{sheet}")):
        with path.open(encoding="utf-8", newline="") as file:
            yield list(csv.reader(file))


@pytest.mark.parametrize("odd", [False, True])
def test_exported_sheets_match_sql_reports(spark, sample_dir, tmp_path, odd):
    data_dir = generate_edge_case_tables(tmp_path).path if odd else sample_dir
    expected = Counter()
    with connect(data_dir) as connection:
        for sheet, headings in SHEET_HEADINGS.items():
            report = connection.sql(sql_definitions.definition(sheet))
            header = [headings.get(column, column) for column in report.columns]
            expected.update(
                (sheet, *zip(header, map(as_text, row))) for row in report.fetchall()
            )
    rows = presets.support_sheets_export(spark, data_dir).toArrow().to_pylist()
    assert Counter((row["sheet"], *row["cells"]) for row in rows) == expected


def test_sheets_preserve_row_order_and_special_characters(spark, data, out_dir):
    shop_names = [
        "",
        None,
        " padded ",
        'a "b", c',
        "a\rb",
        "a\r\nb\n",
        "\\",
        "#식당 🍜",
        '""',
    ]
    shop_nos = range(1, len(shop_names) + 1)
    data.add(
        "shops",
        [shop(shop_no, shop_nm=name) for shop_no, name in zip(shop_nos, shop_names)],
    )
    data.add("request_log", [request("10 12:00:00", shop_nos)])
    sheets_df = support_sheets_export(spark, data.path, FORM, jan(10), out_dir=out_dir)
    details = [
        cells
        for _, cells in collect_tuples(sheets_df.filter("sheet = 'exposure_detail'"))
    ]
    assert [
        cells["업소명"] for cells in sorted(details, key=lambda c: c["순위"])
    ] == shop_names

    csv_rows = [
        row for file in read_sheet_files(out_dir, "exposure_detail") for row in file[1:]
    ]
    assert [row[2] for row in csv_rows] == [name or "" for name in shop_names]
    assert list(read_sheet_files(out_dir, "trend_province")) == [
        [["대지역명", "log_dt", "CNT"], ["Avrelia", "2024-01-10", "1"]]
    ]
    header_only = [[["log_dt", "요청 타입", "1일 요청량"]]]
    assert list(read_sheet_files(out_dir, "trend_type_courier")) == header_only


def test_export_reads_code_table_once(spark, data, out_dir):
    data.add(
        "codes", [{**CODES[3], "det_cd": str(code)} for code in range(2_000, 3_000)]
    )
    data.add("shops", [shop(1)])
    data.add("request_log", [request("10 12:00:00", [1])])
    with measuring(spark) as metrics:
        support_sheets_export(
            spark, data.path, FORM, jan(10), "Avrelia", out_dir=out_dir
        )
    assert 1_000 < metrics.rows_read < 1_100


def test_demand_sheet_is_written_as_single_sorted_file(spark, data, out_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pizza_request = request("10 12:00:00", request=make_request_body(category=2))
    data.add(
        "request_log",
        [request("10 12:00:00"), pizza_request, pizza_request, request("09 12:00:00")],
    )
    support_sheets_export(spark, data.path, FORM, jan(10), out_dir=out_dir)
    [[_, *csv_rows]] = read_sheet_files(out_dir, "trend_category")
    assert csv_rows == [
        ["2024-01-09", "Noodles", "1"],
        ["2024-01-10", "Pizza", "2"],
        ["2024-01-10", "Noodles", "1"],
    ]


def test_catalog_run_preserves_all_rows_and_is_idempotent(spark, data, names, out_dir):
    data.add("shops", [shop(7)])
    data.add(
        "request_log",
        [request("10 12:00:00", [7], log_hour=hour) for hour in (12, -1, None)],
    )
    expected = [
        ("exposure_district", "2024-01-10", 1, 1),
        ("peak_rpm", "2024-01-10", 3, 3),
        ("request_log", "2024-01-10", 3, 3),
        ("trend_category", "2024-01-10", 1, 3),
    ]
    log_table = f"{names.database}.api_log"
    for source in (
        data.path,
        data.path,
        f"catalog:{names.database},request_log={log_table}",
    ):
        summary_df = catalog_report_run(
            spark, source, names, FORM, jan(10), out_dir=out_dir
        )
        assert sorted(collect_tuples(summary_df)) == expected
    partition_columns = [
        (c.name, c.dataType)
        for c in spark.catalog.listColumns(log_table)
        if c.isPartition
    ]
    assert partition_columns == [("log_dt", "string"), ("log_hour", "int")]
    peaks_df = spark.table(f"{names.database}.peaks")
    assert sorted(collect_tuples(peaks_df)) == collect_tuples(
        peak_rpm(spark, data.path)
    )


def test_report_prunes_string_date_partitions(spark, data, names, tmp_path):
    data.add("request_log", [request("10 12:00:00"), *[request("11 12:00:00")] * 500])
    catalog_report_run(
        spark, data.path, names, FORM, out_dir=f"{tmp_path}/the team's reports"
    )
    source = f"catalog:,request_log={names.database}.api_log"
    with measuring(spark) as metrics:
        assert (
            collect_tuples(peak_rpm(spark, source, DayRange.single(jan(10))), "peak")
            == [(1,)] * 3
        )
    assert 0 < metrics.rows_read < 20


def test_catalog_run_needs_no_extra_scan_to_list_log_dates(spark, data, names, out_dir):
    data.add("request_log", [request("11 12:00:00")] * 1_000)
    with measuring(spark) as metrics:
        catalog_report_run(
            spark, data.path, names, FORM, jan(10), out_dir=out_dir
        ).collect()
    # One scan each for the write, the summary and the peaks. The other reports end a day earlier.
    assert 3_000 <= metrics.rows_read < 3_500


@pytest.mark.parametrize(
    ("filed", "days"),
    [
        ([jan(13), jan(10)], DayRange()),
        ([jan(13), jan(10), jan(2)], DayRange(first=jan(8))),
        ([jan(10)], DayRange(jan(9), jan(11))),
        ([None, jan(10)], DayRange()),
        ([], DayRange()),
    ],
    ids=["gap", "open end", "bounded", "null day", "empty"],
)
def test_published_peaks_preserve_dates_and_row_order(
    spark, data, names, out_dir, filed, days
):
    rows = [request("10 12:00:00", log_dt=day) for day in filed]
    non_production_rows = [{**row, "log_dt": jan(20), "env": None} for row in rows]
    data.add("request_log", [*rows, *rows, *non_production_rows])
    catalog_report_run(spark, data.path, names, FORM, jan(10), days, out_dir)
    peaks_df = spark.table(f"{names.database}.peaks")
    assert collect_tuples(peaks_df) == collect_tuples(peak_rpm(spark, data.path, days))


def test_error_identifies_missing_table_or_column(spark, data, names, out_dir):
    source = f"catalog:{names.database}"
    with pytest.raises(ValueError, match=f"no table {names.database}.request_log"):
        catalog_report_run(spark, source, names, FORM)
    incomplete_df = read_log(spark, data.path).drop("env")
    CatalogDatabase(spark, names.database, out_dir).publish(
        "request_log", incomplete_df
    )
    with pytest.raises(ValueError, match="lacks these columns of request_log: env"):
        catalog_report_run(spark, source, names, FORM)


def test_rejects_table_names_that_would_cause_data_loss(spark, names, out_dir):
    with pytest.raises(ValueError, match="a name of its own"):
        replace(names, trend_table="API_LOG")
    database = CatalogDatabase(spark, names.database, out_dir)
    database.publish("ours", spark.range(1))
    spark.range(3).write.saveAsTable(f"{names.database}.theirs")
    with pytest.raises(ValueError, match="not an external table"):
        database.publish("theirs", spark.range(1))
    assert spark.table(f"{names.database}.theirs").count() == 3


@pytest.mark.parametrize("statement", ["CREATE TABLE", "__old`$", "__new` RENAME"])
def test_interrupted_publish_preserves_existing_table(
    spark, names, out_dir, monkeypatch, statement
):
    database = CatalogDatabase(spark, names.database, out_dir)
    original_sql = spark.sql
    old_df, new_df = (
        spark.range(size).selectExpr("id", "id % 2 AS day") for size in (3, 5)
    )
    database.publish("report", old_df, ["day"])

    def interrupt_sql(query):
        if re.search(statement, query) and not query.startswith("DROP"):
            raise InterruptedError
        return original_sql(query)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", interrupt_sql)
        database.publish("report", new_df, ["day"])
    assert spark.table(database.qualified("report")).count() == 3
    assert database.publish("report", new_df, ["day"]).count() == 5
    assert [table.name for table in spark.catalog.listTables(names.database)] == [
        "report"
    ]


def test_report_stays_readable_during_replacement(spark, names, out_dir, monkeypatch):
    database = CatalogDatabase(spark, names.database, out_dir)
    original_sql = spark.sql
    row_counts = []
    database.publish("report", spark.range(3))

    def spy_sql(query):
        result = original_sql(query)
        row_counts.append(spark.table(database.qualified("report")).count())
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", spy_sql)
        assert database.publish("report", spark.range(5)).count() == 5
    assert set(row_counts[:-1]) == {3} and row_counts[-1] == 5


@pytest.mark.parametrize(
    "definition",
    [
        "(id BIGINT, day BIGINT) USING csv",
        "(id BIGINT, day STRING) USING parquet",
        "(id BIGINT, day BIGINT) USING parquet PARTITIONED BY (day)",
        "(id BIGINT, day BIGINT) USING parquet CLUSTERED BY (id) INTO 2 BUCKETS",
    ],
)
def test_table_with_incompatible_definition_is_recreated(
    spark, names, out_dir, tmp_path, definition
):
    database = CatalogDatabase(spark, names.database, out_dir)
    database.publish("other", spark.range(1))
    (old_location := tmp_path / "earlier").mkdir()
    spark.sql(
        f"CREATE TABLE {database.qualified('report')} {definition} LOCATION '{old_location}'"
    )
    published_df = database.publish(
        "report", spark.range(3).selectExpr("id", "id % 2 AS day")
    )
    assert sorted(collect_tuples(published_df.distinct())) == [(0, 0), (1, 1), (2, 0)]
