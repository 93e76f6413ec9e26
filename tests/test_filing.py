"""Check that deduplication never shuffles all duplicates of a log row to a single task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listinglens.operators import filing
from listinglens.operators.filing import deduplicate_by_hour
from listinglens.sources.schemas import LOG_SCHEMA
from tests.builders import at, jan, collect_tuples
from tests.metrics import measuring

LINES, EVERY = 30_000, 100


def make_skewed_lines(spark, timestamp, hour):
    """Build log lines with one timestamp. Every 100th has a unique body; the rest are duplicates."""
    line_id = F.col("id")
    values = {
        "log_dt": F.lit(jan(10)),
        "log_hour": F.lit(hour),
        "log_date": F.lit(timestamp and timestamp.isoformat()),
        "request": F.when(line_id % EVERY == 0, line_id),
    }
    columns = (
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in LOG_SCHEMA
    )
    return spark.range(LINES, numPartitions=6).select(
        *columns, line_id.alias("line_id")
    )


@pytest.mark.parametrize(("time", "hour"), [(at("10 12:00:00"), 12), (None, None)])
def test_skewed_duplicates_are_aggregated_before_shuffle(
    spark, monkeypatch, time, hour
):
    monkeypatch.setattr(filing, "ROWS_PER_LANE", 100)
    with measuring(spark) as metrics:
        deduped_df = deduplicate_by_hour(
            make_skewed_lines(spark, time, hour), least=["line_id"]
        )
        first_lines = sorted(collect_tuples(deduped_df, "line_id", "request"))
    assert first_lines == sorted(
        [(1, None), *((n, str(n)) for n in range(0, LINES, EVERY))]
    )
    assert metrics.rows_shuffled < LINES / 30


def test_salt_buckets_are_sized_by_deduplicated_row_count(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(filing, "ROWS_PER_LANE", 1_000)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    deduped_df = deduplicate_by_hour(make_skewed_lines(spark, at("10 12:00:00"), 12))
    assert deduped_df.columns == LOG_SCHEMA.names
    assert collect_tuples(
        deduped_df.groupBy(F.spark_partition_id()).count(), "count"
    ) == [(LINES // EVERY + 1,)]
