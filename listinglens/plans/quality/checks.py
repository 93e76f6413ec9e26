"""Data quality checks for the request log, the shop table and the region hierarchy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import vocabulary
from listinglens.functions.documents import REQUEST_PARSER, has_results
from listinglens.functions.labels import first_matching_label
from listinglens.functions.text import row_digest
from listinglens.functions.times import HOUR, bucket_number, local_time
from listinglens.operators.counts import count_requests
from listinglens.operators.dimensions import (
    REGION_COLUMNS,
    RegionRule,
    code_list,
    is_yes,
    region_tree,
)
from listinglens.operators.requests import (
    with_parsed_body_fields,
    with_scanned_body_fields,
    with_shop_ids,
)
from listinglens.operators.scans import (
    filter_by_partition_hours,
    read_log_by_event_days,
    with_local_timestamp,
    filter_traffic,
)
from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources.schemas import LOG_SCHEMA
from listinglens.sources.tables import (
    check_stored_schema,
    read_log,
    read_table,
    read_tables,
)


def count_log_faults(log: DataFrame) -> DataFrame:
    """Count the rows that fail each check, per day. A row may fail several checks.

    Duplicates are detected by row hash to avoid shuffling full rows.
    """
    valid_ids = F.array_compact("shop_ids")
    checks = {
        "bad_env": _is_false_or_null(F.col("env").isin(*vocabulary.ENVIRONMENTS)),
        "no_type": F.col("logtype").isNull() | F.col("servicetype").isNull(),
        "bad_hour": _is_false_or_null(F.col("log_hour").between(0, 23)),
        "no_time": F.col("log_date").isNull(),
        "wrong_day": local_time().cast("date") != F.col("log_dt"),
        "bad_body": ~REQUEST_PARSER.is_valid(F.col("request")),
        "no_results": ~has_results(),
        "bad_element": F.array_size(valid_ids) < F.array_size("shop_ids"),
        "shop_twice": F.array_size(F.array_distinct(valid_ids))
        < F.array_size(valid_ids),
    }
    digest = row_digest(
        [name for name in LOG_SCHEMA.names if name != "resultshops"], "resultshops"
    )
    flagged = with_shop_ids(log).withColumns({"digest": digest, **checks})
    deduplicated = flagged.groupBy("log_dt", "digest", *checks).agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    return deduplicated.groupBy("log_dt").agg(
        F.sum(copies).alias("total"),
        F.sum(copies - 1).alias("repeats"),
        *(
            F.sum(F.when(F.col(check), copies).otherwise(0)).alias(check)
            for check in checks
        ),
    )


def compute_arrival_delays(log: DataFrame) -> DataFrame:
    """Count requests per local event date and arrival delay in hours, with the cumulative share."""
    partition_hour = bucket_number(F.col("log_dt").cast("timestamp_ntz"), HOUR) + F.col(
        "log_hour"
    )
    delay = (partition_hour - bucket_number(F.col("local_ts"), HOUR)).alias(
        "delay_hours"
    )
    event_date = F.col("local_ts").cast("date").alias("day")
    counts = count_requests(
        with_local_timestamp(filter_by_partition_hours(filter_traffic(log))),
        event_date,
        delay,
    )
    day_window = Window.partitionBy("day")
    cumulative_requests = F.sum("requests").over(day_window.orderBy("delay_hours"))
    return counts.withColumn(
        "share_filed", cumulative_requests / F.sum("requests").over(day_window)
    )


def compare_scanned_and_parsed(log: DataFrame) -> DataFrame:
    """Compare scanned and JSON-parsed body fields, counting requests per day, field and outcome."""
    fields = ("neighborhood_cd", "category_cd")
    extracted = with_scanned_body_fields(filter_traffic(log), *fields)
    extracted = with_parsed_body_fields(
        extracted.withColumnsRenamed({name: f"scanned_{name}" for name in fields}),
        *fields,
    )

    def compare_field(name: str) -> Column:
        scanned = F.col(f"scanned_{name}")
        parsed = F.col(name)
        outcome = first_matching_label(
            {
                "neither": scanned.isNull() & parsed.isNull(),
                "scan_only": parsed.isNull(),
                "json_only": scanned.isNull(),
                "same": scanned == parsed,
                "differ": scanned != parsed,
            }
        )
        return F.struct(
            F.lit(REQUEST_PARSER.paths[name]).alias("field_name"),
            outcome.alias("outcome"),
        )

    outcomes = extracted.select(
        "log_dt", F.inline(F.array(*map(compare_field, fields)))
    )
    return count_requests(outcomes, "log_dt", "field_name", "outcome")


def find_shop_problems(shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Validate shop flags, required fields and codes; return one row per shop and failed check."""
    categories = code_list(codes, vocabulary.CATEGORY_CODE_GROUP).select(
        F.col("det_cd").alias("ct_cd"), is_yes("use_yn").alias("category_active")
    )
    neighborhoods = code_list(codes, vocabulary.NEIGHBORHOOD_CODE_GROUP).select(
        F.col("det_cd").alias("rgn3_cd"),
        is_yes("use_yn").alias("neighborhood_active"),
        F.col("ref_1").alias("province_cd"),
        F.col("ref_2").alias("district_cd"),
    )
    enriched_shops = shops.join(categories, "ct_cd", "left").join(
        neighborhoods, "rgn3_cd", "left"
    )

    has_neighborhood = F.col("neighborhood_active").isNotNull()
    checks = {
        "bad_flag": _is_false_or_null(
            F.col("use_yn").isin("Y", "N") & F.col("block_yn").isin("Y", "N")
        ),
        "no_owner": F.col("shop_owner_no").isNull(),
        "no_name": F.col("shop_nm").isNull(),
        "unknown_category": F.col("category_active").isNull(),
        "inactive_category": ~F.col("category_active"),
        "unknown_neighborhood": ~has_neighborhood,
        "inactive_neighborhood": ~F.col("neighborhood_active"),
        "district_mismatch": has_neighborhood
        & _is_false_or_null(F.col("rgn2_cd") == F.col("district_cd")),
        "province_mismatch": has_neighborhood
        & _is_false_or_null(F.col("rgn1_cd") == F.col("province_cd")),
    }
    failed_checks = F.array(
        *(F.when(condition, check) for check, condition in checks.items())
    )
    return enriched_shops.select(
        "shop_no", F.explode(F.array_compact(failed_checks)).alias("problem")
    )


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def log_quality_daily(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Validate the log's schema, then count duplicate and invalid rows per day."""
    check_stored_schema(spark, data_dir, "request_log")
    return count_log_faults(read_log(spark, data_dir, days))


def late_filing_profile(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Profile each day's arrival delays in hours, to show how long to wait before reporting."""
    return compute_arrival_delays(read_log_by_event_days(spark, data_dir, days))


def extraction_mismatch(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Count the requests that demand reports lose or gain by scanning bodies instead of parsing."""
    return compare_scanned_and_parsed(read_log(spark, data_dir, days))


def shop_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shops that the audits silently skip because of their flags or codes."""
    return find_shop_problems(*read_tables(spark, data_dir, "shops", "codes"))


def region_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the region hierarchy and flag which of the four rules accept each neighborhood."""
    tree = region_tree(read_table(spark, data_dir, "codes"))
    flags = (
        rule.accepts().eqNullSafe(True).alias(rule.name.lower()) for rule in RegionRule
    )
    return tree.select(*REGION_COLUMNS, *flags)
