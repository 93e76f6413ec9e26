"""Export the detail audit and demand reports as CSV sheets with the headers support staff use."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.periods import local_today
from listinglens.plans.audits.detail import get_appearance_details
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.demand.trends import sort_by_volume, build_demand_reports
from listinglens.sources.csv_files import read_csv_as_map, write_csv
from listinglens.sources.filesystem import join
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_tables
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import SHEET_HEADINGS


def export_sheets(reports: Mapping[str, DataFrame], export_dir: str) -> DataFrame:
    """Write each report to a subdirectory named after it and read all back as ``sheet, cells``."""
    sheets = []
    for name, df in reports.items():
        path = join(export_dir, name)
        write_csv(df, path, SHEET_HEADINGS[name])
        sheets.append(
            read_csv_as_map(df.sparkSession, path).select(
                F.lit(name).alias("sheet"), "*"
            )
        )
    return reduce(DataFrame.unionByName, sheets)


def support_sheets_export(
    spark: SparkSession,
    data_dir: str,
    form: AuditForm,
    as_of: date | None = None,
    province_nm: str = "",
    province_cd: str = "",
    out_dir: str | None = None,
) -> DataFrame:
    """Export the detail audit and the eight demand reports as CSV sheets with Korean headers.

    Each export goes to a new versioned directory. Reading a sheet's files in filename order
    preserves the report's row order. Each returned row maps the CSV headers to their string values.
    """
    log, shops, codes = read_tables(spark, data_dir, "request_log", "shops", "codes")
    # Materialize once: seven reports look up regions or categories, with a scan per code list.
    codes = materialize(codes)
    reports = {"exposure_detail": get_appearance_details(log, shops, codes, form)}
    demand_reports = build_demand_reports(
        log, codes, as_of or local_today(), province_nm, province_cd
    )
    # These have only one row per day and name. A multi-partition sort would aggregate them twice.
    reports |= {
        name: sort_by_volume(df.coalesce(1), label)
        for name, (df, label) in demand_reports.items()
    }
    output = VersionedOutput(spark, resolve_job_dir(spark, out_dir, "support_sheets"))
    return export_sheets(reports, output.next_path())
