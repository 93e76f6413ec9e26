"""Streaming impression evidence for new tickets.

Evidence is additive, so it is computed incrementally. Each micro-batch joins only its new
impressions to the tickets for those shops, and only its new tickets to earlier impressions, then
merges the result into the running totals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.functions.times import DAY, interval, micros, to_local
from listinglens.operators.counts import count_requests
from listinglens.operators.joins import semi_join
from listinglens.operators.ranges import count_requests_in_ranges
from listinglens.operators.requests import explode_listed_shops
from listinglens.operators.scans import with_local_timestamp, filter_traffic
from listinglens.sources.filesystem import join, list_subdirs_containing
from listinglens.sources.stored import PartitionedTable
from listinglens.sources.workspace import resolve_job_dir
from listinglens.streaming.runner import TriggerConfig, RunningTotals

_TICKETS, _SIGHTINGS = "tickets", "sightings"

# ``micros`` duplicates the timestamp as an integer so that Spark can use it for data skipping.
_ARRIVAL_SCHEMA = (
    "ticket_id LONG, shop_no STRING, time TIMESTAMP_NTZ, micros LONG, requests LONG,"
    " day DATE, batch_id LONG, kind STRING"
)
_EVIDENCE_SCHEMA = "ticket_id LONG, shop_no STRING, shown_requests LONG, first_shown TIMESTAMP_NTZ, day DATE"


@dataclass(frozen=True)
class _ArrivalStore:
    """Stores tickets and impression counts per shop and time, partitioned by UTC day, batch and kind."""

    table: PartitionedTable

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("time")
        storage_columns = {
            "micros": micros(event_time),
            "day": event_time.cast("date"),
            "batch_id": F.lit(batch_id).cast("long"),
            "kind": F.when(F.col("ticket_id").isNull(), _SIGHTINGS).otherwise(_TICKETS),
        }
        self.table.replace(
            count_requests(batch_df, "ticket_id", "shop_no", event_time).withColumns(
                storage_columns
            )
        )

    def days(self, kind: str, batch_id: int) -> set[date]:
        """Return the day partitions to which the batch wrote rows of this kind."""
        day_dirs = list_subdirs_containing(
            self.table.spark, self.table.path, f"batch_id={batch_id}/kind={kind}"
        )
        return {date.fromisoformat(name.removeprefix("day=")) for name in day_dirs}

    def read(self, kind: str, days: set[date], *offsets: int) -> DataFrame:
        """Read rows of this kind for ``days`` and for the days at the given offsets from them."""
        partitions = {
            str(day + timedelta(days=offset))
            for day in days
            for offset in (0, *offsets)
        }
        return self.table.read(only=partitions).filter(F.col("kind") == kind)


def compute_ticket_evidence(
    tickets_df: DataFrame, impressions_df: DataFrame
) -> DataFrame:
    """Count the requests that listed each ticket's shop in the 24 hours from its ``time``.

    The result also includes the local time of the first such request.
    """
    opened_at = F.col("time")
    ranges_df = tickets_df.select(
        "ticket_id",
        "shop_no",
        "day",
        opened_at.alias("start"),
        (opened_at + interval(DAY)).alias("stop"),
    )
    return count_requests_in_ranges(impressions_df, ranges_df, with_first=True).select(
        "ticket_id",
        "shop_no",
        F.col("requests").alias("shown_requests"),
        to_local(F.col("first_time")).alias("first_shown"),
        "day",
    )


def _compute_incremental_evidence(store: _ArrivalStore, batch_id: int) -> DataFrame:
    """Return a stored batch's evidence delta: up to two rows per ticket, at least one per new ticket."""
    is_new = F.col("batch_id") == batch_id
    is_old = F.col("batch_id") < batch_id
    ticket_days, impression_days = (
        store.days(kind, batch_id) for kind in (_TICKETS, _SIGHTINGS)
    )
    new_tickets_df = store.read(_TICKETS, ticket_days).filter(is_new)
    new_impressions_df = store.read(_SIGHTINGS, impression_days).filter(is_new)
    if batch_id == 0:
        return compute_ticket_evidence(new_tickets_df, new_impressions_df)

    old_tickets_df = store.read(_TICKETS, impression_days, -1).filter(is_old)
    affected_tickets_df = new_tickets_df.unionByName(
        semi_join(old_tickets_df, new_impressions_df, ["shop_no"])
    )
    evidence_df = compute_ticket_evidence(affected_tickets_df, new_impressions_df)
    if ticket_days:
        since_earliest_ticket = (
            F.col("micros") >= new_tickets_df.agg(F.min("micros")).first()[0]
        )
        old_impressions_df = store.read(_SIGHTINGS, ticket_days, 1).filter(
            is_old & since_earliest_ticket
        )
        evidence_df = evidence_df.union(
            compute_ticket_evidence(new_tickets_df, old_impressions_df)
        )
    return evidence_df


def stream_ticket_evidence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join new tickets to live traffic to track whether each shop is shown within the next 24 hours.

    Tickets and impressions may arrive in either order and arbitrarily late.
    """
    tickets_df = pace.read(spark, data_dir, "audit_tickets").select(
        "ticket_id",
        F.trim("shop_no").alias("shop_no"),
        F.col("opened_at").alias("time"),
    )
    impressions_df = explode_listed_shops(
        with_local_timestamp(filter_traffic(pace.read(spark, data_dir, "request_log")))
    )
    events_df = tickets_df.filter(F.col("shop_no") != "").unionByName(
        impressions_df.select("shop_no", F.col("log_date").alias("time")),
        allowMissingColumns=True,
    )
    job_dir = resolve_job_dir(spark, out_dir, "live_ticket_evidence")

    def make_table(
        name: str, schema: str, partition_by: list[str], sort_column: str
    ) -> PartitionedTable:
        path = join(job_dir, name)
        return PartitionedTable(
            spark, path, StructType.fromDDL(schema), partition_by, [sort_column]
        )

    store = _ArrivalStore(
        make_table("arrivals", _ARRIVAL_SCHEMA, ["day", "batch_id", "kind"], "micros")
    )
    evidence_table = make_table("table", _EVIDENCE_SCHEMA, ["day"], "ticket_id")
    aggregations = {"shown_requests": F.sum, "first_shown": F.min}
    totals = RunningTotals(join(job_dir, "totals"), "day", aggregations)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add(batch_df, batch_id)
        evidence_table.replace(
            totals.add(_compute_incremental_evidence(store, batch_id), batch_id)
        )

    pace.run(events_df, job_dir, process_batch)
    return evidence_table.read().drop("day")
