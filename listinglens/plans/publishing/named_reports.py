"""Build load, demand and exposure reports from catalog tables and publish them to the catalog."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import list_length
from listinglens.operators.filing import PARTITION_COLUMNS
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.plans.audits.district import exposure_district
from listinglens.plans.audits.forms import AuditForm
from listinglens.plans.demand.trends import trend_category
from listinglens.plans.load.peaks import peak_rpm
from listinglens.sources.filesystem import qualify_path, join
from listinglens.sources.named_tables import CatalogDatabase
from listinglens.sources.tables import (
    CATALOG_PREFIX,
    check_stored_schema,
    is_catalog,
    read_log,
    read_tables,
)
from listinglens.sources.workspace import resolve_job_dir, materialize
from listinglens.vocabulary import SHOWN


@dataclass(frozen=True)
class TableNames:
    """Names of the target database, the three input tables and the three report tables."""

    database: str
    log_table: str = "request_log"
    shops_table: str = "shops"
    codes_table: str = "codes"
    peaks_table: str = "peak_rpm"
    trend_table: str = "trend_category"
    exposure_table: str = "exposure_district"

    def __post_init__(self) -> None:
        _, *tables = map(str.lower, astuple(self))
        if len(set(tables)) < len(tables):
            raise ValueError(
                f"Every table needs a name of its own: {', '.join(tables)}"
            )


def save_input_tables(
    database: CatalogDatabase, data_dir: str, names: TableNames
) -> str:
    """Copy the full log, shops and codes to the catalog and return their ``catalog:`` source spec.

    The log is partitioned by day (as a string) and by hour, which may be null or out of range.
    """
    tables = {
        "request_log": names.log_table,
        "shops": names.shops_table,
        "codes": names.codes_table,
    }
    for table in tables:
        check_stored_schema(database.spark, data_dir, table)
    log, shops, codes = read_tables(database.spark, data_dir, *tables)
    rebalanced_log = log.withColumn("log_dt", F.col("log_dt").cast("string")).hint(
        "rebalance", *PARTITION_COLUMNS
    )
    database.publish(names.log_table, rebalanced_log, PARTITION_COLUMNS)
    database.publish(names.shops_table, shops)
    database.publish(names.codes_table, codes)
    mappings = (
        f"{logical_name}={database.qualified(catalog_name)}"
        for logical_name, catalog_name in tables.items()
    )
    return ",".join([CATALOG_PREFIX + database.name, *mappings])


def _summarize_by_day(
    source: str, df: DataFrame, day_col: str, measure: Column
) -> DataFrame:
    day_str = F.col(day_col).cast("date").cast("string").alias("day")
    return df.groupBy(F.lit(source).alias("source"), day_str).agg(
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(measure.cast("long"))).alias("total"),
    )


def _compute_minute_peaks(
    spark: SparkSession, source_spec: str, days: DayRange, log_summary: DataFrame
) -> DataFrame:
    """Run :func:`peak_rpm`, avoiding the extra log scan that lists the days of an unbounded range.

    The days come from ``log_summary``, unless it is empty or has a day ``DayRange`` cannot express.
    """
    if days.is_bounded:
        return peak_rpm(spark, source_spec, days)
    day = F.col("day").cast("date")
    valid_day = F.when(DayRange(date.min, date.max).contains(day), day)
    log_days = [value for (value,) in log_summary.select(valid_day).collect()]
    if not log_days or None in log_days:
        return peak_rpm(spark, source_spec, days)
    peaks = peak_rpm(spark, source_spec, DayRange(min(log_days), max(log_days)))
    return peaks.filter(
        day.cast("string").isin([value.isoformat() for value in log_days])
    )


def catalog_report_run(
    spark: SparkSession,
    data_dir: str,
    names: TableNames,
    form: AuditForm,
    as_of: date | None = None,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish per-minute peaks, category demand and a district audit as catalog tables.

    File inputs are first copied to the catalog; catalog inputs are read in place. Peaks cover
    ``days``, demand ends on ``as_of``, and ``form`` configures the audit. A rerun overwrites each
    table. Returns a daily summary of the log and each report, read back from the catalog: the row
    count and the total of result list lengths, peaks, requests or shown shops, respectively.
    """
    location = qualify_path(
        spark, join(resolve_job_dir(spark, out_dir, "named_tables"), names.database)
    )
    database = CatalogDatabase(spark, names.database, location)
    source_spec = (
        data_dir
        if is_catalog(data_dir)
        else save_input_tables(database, data_dir, names)
    )
    log = read_log(spark, source_spec, days)
    log_summary = materialize(
        _summarize_by_day(
            "request_log", log, "log_dt", list_length(F.col("resultshops"))
        )
    )
    reports = {
        names.peaks_table: _compute_minute_peaks(spark, source_spec, days, log_summary),
        names.trend_table: trend_category(spark, source_spec, as_of),
        names.exposure_table: exposure_district(spark, source_spec, form),
    }
    peaks, trend, exposure = (
        database.publish(table, df) for table, df in reports.items()
    )
    summaries = (
        log_summary,
        _summarize_by_day("peak_rpm", peaks, "day", F.col("peak")),
        _summarize_by_day("trend_category", trend, "log_dt", F.col("requests")),
        _summarize_by_day(
            "exposure_district", exposure, "local_ts", F.col("shown") == SHOWN
        ),
    )
    return reduce(DataFrame.unionByName, summaries)
