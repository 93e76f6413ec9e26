"""Build compacted, migrated and flattened tables from the log. The input is never modified."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.functions.documents import list_length, shop_ids
from listinglens.functions.json_text import as_flag, as_number, as_texts
from listinglens.functions.text import full_match
from listinglens.functions.times import local_time
from listinglens.operators.dimensions import REGION_COLUMNS, categories, join_regions
from listinglens.operators.filing import deduplicate_by_hour
from listinglens.operators.requests import (
    elements,
    with_parsed_body_fields,
    with_struct_fields,
)
from listinglens.operators.scans import (
    filter_by_partition_days,
    read_log_by_event_days,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.stored import overwrite_day_partitions
from listinglens.sources.tables import read_log, read_table
from listinglens.sources.workspace import resolve_job_dir


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table's row count does not match its sources."""


def correct_partition_columns(log: DataFrame) -> DataFrame:
    """Recompute the partition day and hour from local event time; flag changes as ``refiled``.

    Rows without a timestamp keep their existing partition values.
    """
    day = F.coalesce(local_time().cast("date"), "log_dt")
    hour = F.coalesce(F.hour(local_time()), "log_hour")
    partition_changed = (day != F.col("log_dt")) | ~hour.eqNullSafe(F.col("log_hour"))
    return log.withColumn("refiled", partition_changed).withColumns(
        {"log_dt": day, "log_hour": hour}
    )


def unified_log(legacy_log: DataFrame, log: DataFrame) -> DataFrame:
    """Union both logs under a common schema with a plain ``shop_ids`` array.

    Unparseable IDs become null and keep their position in the array.
    """

    def parse_shop_id(raw_id: Column) -> Column:
        return F.when(full_match(raw_id, " *[0-9]+ *"), F.trim(raw_id))

    def normalize_log(df: DataFrame, log_format: str, raw_ids: Column) -> DataFrame:
        df = with_struct_fields(
            df, F.struct(F.transform(raw_ids, parse_shop_id).alias("shop_ids"))
        )
        invalid_id_count = list_length(
            F.filter("shop_ids", lambda shop_no: shop_no.isNull())
        )
        return df.drop("resultshops").select(
            F.lit(log_format).alias("log_format"),
            "*",
            invalid_id_count.alias("unreadable"),
        )

    results = F.col("resultshops")
    return normalize_log(legacy_log, "legacy", results).union(
        normalize_log(log, "json", shop_ids(results))
    )


def validate_daily_counts(written: DataFrame, **sources: DataFrame) -> None:
    """Raise :class:`RowCountMismatchError` unless each format's daily counts match its source."""
    row_deltas = written.select("log_format", "log_dt", F.lit(1).alias("surplus"))
    for log_format, source in sources.items():
        row_deltas = row_deltas.union(
            source.select(F.lit(log_format), "log_dt", F.lit(-1))
        )
    daily_deltas = row_deltas.groupBy("log_format", "log_dt").agg(
        F.sum("surplus").alias("surplus")
    )
    mismatch = daily_deltas.filter(F.col("surplus") != 0).first()
    if mismatch:
        raise RowCountMismatchError(
            f"{mismatch.surplus:+} {mismatch.log_format} rows on {mismatch.log_dt}"
        )


def flat_requests(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Parse production request bodies and add region and category names for known codes."""
    body_fields = ("neighborhood_cd", "category_cd", "franchise_no", "page_offset")
    requests_with_regions = join_regions(
        with_parsed_body_fields(filter_traffic(log), *body_fields), codes, how="left"
    )
    return requests_with_regions.join(
        categories(codes, either_flag=True), "category_cd", "left"
    ).select(
        "log_dt",
        local_time().alias("local_ts"),
        "logtype",
        *REGION_COLUMNS,
        "category_cd",
        "category_nm",
        "franchise_no",
        "page_offset",
    )


def flat_elements(log: DataFrame) -> DataFrame:
    """Explode production result lists into typed rows with on-page and overall ranks."""
    requests = with_parsed_body_fields(
        filter_traffic(log), "neighborhood_cd", "page_offset"
    )
    requests = requests.withColumn("local_ts", local_time())
    result_elements = elements(
        requests, "ad_kind", "ads_in_service", "shop_score", "blocked", "shop_opened"
    )
    return result_elements.select(
        "log_dt",
        "local_ts",
        "logtype",
        "neighborhood_cd",
        "rank",
        (F.col("page_offset") + F.col("rank")).alias("overall_rank"),
        "shop_no",
        "ad_kind",
        as_texts(F.col("ads_in_service")).alias("ads_in_service"),
        as_number(F.col("shop_score")).alias("score"),
        as_flag(F.col("blocked")).alias("blocked"),
        as_flag(F.col("shop_opened")).alias("shop_opened"),
    )


def compact_log(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a deduplicated log copy partitioned by event time; return row counts per day and hour.

    ``days`` selects output partitions. Their rows are read from whichever source partitions
    contain them, so late-arriving rows are included.
    """
    log = read_log(spark, data_dir, days)
    if days != ALL_DAYS:
        null_timestamp_rows = log.filter(F.col("log_date").isNull())
        log = (
            read_log_by_event_days(spark, data_dir, days)
            .drop("local_ts")
            .unionByName(null_timestamp_rows)
        )
    corrected = correct_partition_columns(log)
    path = resolve_job_dir(spark, out_dir, "compacted_log")
    written = overwrite_day_partitions(
        deduplicate_by_hour(corrected), path, days=days, regroup=False
    )
    # After the union, a null refiled flag identifies rows read back from the output.
    combined = corrected.unionByName(written, allowMissingColumns=True)
    return combined.groupBy("log_dt", "log_hour").agg(
        F.count("refiled").alias("rows_in"),
        F.count_if("refiled").alias("refiled"),
        F.count_if(F.col("refiled").isNull()).alias("rows_out"),
    )


def migrate_legacy_log(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the legacy and current logs to one table, with shop IDs as rank-ordered arrays."""
    legacy_log = filter_by_partition_days(
        read_table(spark, data_dir, "legacy_log"), days
    )
    log = read_log(spark, data_dir, days)
    path = resolve_job_dir(spark, out_dir, "unified_log")
    written = overwrite_day_partitions(
        unified_log(legacy_log, log), path, days=days, regroup=False
    )
    validate_daily_counts(written, legacy=legacy_log, json=log)
    return written


def enrich_requests(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a flat request table with region and category names, for ad hoc demand analysis."""
    requests = flat_requests(
        read_log(spark, data_dir, days), read_table(spark, data_dir, "codes")
    )
    return overwrite_day_partitions(
        requests,
        resolve_job_dir(spark, out_dir, "flat_requests"),
        days=days,
        regroup=False,
    )


def unnest_ranked(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a flat, typed table of all result elements, for ad hoc exposure analysis."""
    result_elements = flat_elements(read_log(spark, data_dir, days))
    return overwrite_day_partitions(
        result_elements,
        resolve_job_dir(spark, out_dir, "flat_elements"),
        days=days,
        regroup=False,
    )
