"""Parse, validate and ingest the collector's raw lines as log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.functions.json_text import parse_object
from listinglens.functions.labels import first_matching_label
from listinglens.functions.times import local_time, parse_time
from listinglens.operators.filing import deduplicate_by_hour
from listinglens.operators.joins import semi_join, broadcast_if_small
from listinglens.operators.requests import with_struct_fields
from listinglens.operators.scans import get_day_range
from listinglens.sources.schemas import RECORD_COLUMNS
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.time_index import prune_files_by_event_date
from listinglens.sources.workspace import materialize

# Fields of a line's JSON payload. Extra fields are ignored, and missing fields are null.
PAYLOAD_SCHEMA = (
    "log_date STRING, env STRING, servicetype STRING, logtype STRING, request STRING,"
    " resultshops ARRAY<STRING>"
)


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse each line into log columns, setting ``reason`` if the line is invalid.

    Only invalid lines keep their ``payload``. Lines that fail to parse are parsed again with a
    minimal schema, to distinguish an invalid result list from malformed JSON.
    """
    payload = F.col("payload")
    record = F.col("record")
    parsed_record = parse_object(payload, PAYLOAD_SCHEMA)
    lines = with_struct_fields(feed, F.struct(parsed_record.alias("record")))
    fallback_header = F.when(record.isNull(), parse_object(payload, "log_date STRING"))
    lines = with_struct_fields(lines, F.struct(fallback_header.alias("header")))
    log_date = parse_time(F.coalesce("record.log_date", "header.log_date"))
    reason = first_matching_label(
        {
            "not_json": record.isNull() & F.col("header").isNull(),
            "bad_time": log_date.isNull(),
            "bad_list": record.isNull(),
        }
    )
    columns = {name: record[name] for name in RECORD_COLUMNS} | {"log_date": log_date}
    columns |= {"reason": reason, "payload": F.when(reason.isNotNull(), payload)}
    return filed(lines.withColumns(columns).drop("record", "header"))


def filed(records: DataFrame) -> DataFrame:
    """Derive the ``log_dt`` and ``log_hour`` partition columns from the request's local time."""
    return records.withColumns(
        {"log_dt": local_time().cast("date"), "log_hour": F.hour(local_time())}
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("reason").isNull())


def to_quarantine_records(lines: DataFrame) -> DataFrame:
    """Convert invalid lines to quarantine records, with their UTC arrival date."""
    received_day = F.col("received_at").cast("date").alias("received_day")
    rejected = lines.filter(F.col("reason").isNotNull())
    return rejected.select("line_id", "received_at", "payload", "reason", received_day)


def append_new_lines(table: PartitionedTable, lines: DataFrame) -> None:
    """Append only lines whose ``line_id`` is not in the table, so that retries are idempotent."""
    table.append(lines.join(table.read().select("line_id"), "line_id", "left_anti"))


def validate_and_quarantine(feed: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse and materialize the feed once, quarantine invalid lines and return the valid ones."""
    lines = materialize(parse_lines(feed))
    rejected = to_quarantine_records(lines)
    append_new_lines(
        PartitionedTable.like(rejected, quarantine_path, "received_day"), rejected
    )
    return filter_valid_lines(lines)


def exclude_logged_records(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Return the materialized lines whose record is not in any partition of ``log``."""
    candidates = semi_join(log, lines, ["log_date"])
    existing = candidates.select(
        *(F.col(name).alias(f"held_{name}") for name in RECORD_COLUMNS)
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"held_{name}")) for name in RECORD_COLUMNS
    ]
    return lines.join(
        broadcast_if_small(existing.distinct()), join_condition, "left_anti"
    )


def append_new_records(
    log: PartitionedTable, lines: DataFrame, misfiled: bool = False
) -> None:
    """Deduplicate valid, materialized lines and append the records not already in the log.

    If the log has a ``line_id`` column, each record gets the ID of its first line. Records are
    checked against the log itself, so a retry after a partial write appends only the remainder.
    By default only the lines' own partitions are scanned. Set ``misfiled`` if rows may be in the
    wrong partition, to scan the files containing requests from the lines' dates instead.
    """
    if log.exists():
        if misfiled:
            day_range = get_day_range(lines, "log_dt")
            pruned_log = prune_files_by_event_date(
                log.read(), log.path, F.col("log_date"), day_range
            )
        else:
            pruned_log = log.read_beside(lines)
        lines = exclude_logged_records(lines, pruned_log)
    log.append(deduplicate_by_hour(lines, least=["line_id"]), regroup=False)
