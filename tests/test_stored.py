"""Test that memory use of day-partitioned writes does not grow with the rows per task."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from listinglens.plans.ingest import landing, rewrites
from listinglens.session import keeping_files_open
from listinglens.sources.stored import MAX_OPEN_FILES, overwrite_day_partitions
from tests.builders import (
    at,
    list_data_files,
    element,
    jan,
    line,
    request,
    collect_tuples,
)
from tests.metrics import measuring

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def long_lists(data):
    """Write one small log file with 200,000 array elements interleaved across five days."""
    results = [element(shop_no) for shop_no in range(1, 101)]
    timestamps = (at("10 12:00:00") + timedelta(i % 5, i) for i in range(2_000))
    data.add("request_log", [request(ts, results) for ts in timestamps])
    return data


def test_unnested_elements_are_written_without_buffering(spark, long_lists, out_dir):
    with measuring(spark) as metrics:
        unnested_df = rewrites.unnest_ranked(spark, long_lists.path, out_dir=out_dir)
    assert metrics.bytes_held_to_write == 0
    counts = collect_tuples(unnested_df.groupBy("log_dt").count().orderBy("log_dt"))
    assert counts == [(jan(day), 40_000) for day in range(10, 15)]
    assert len(list_data_files(out_dir)) == 5


def test_merge_copies_log_without_buffering_it(spark, long_lists, out_dir):
    long_lists.add("log_feed", [line(1, request("10 13:00:00", [7]))])
    with measuring(spark) as metrics:
        counts_df = landing.merge_feed_into_log(spark, long_lists.path, out_dir)
    assert metrics.bytes_held_to_write < 200_000 * len(element(1)) / 3
    totals_df = counts_df.agg(
        *map(F.sum, ("rows_before", "inserted", "elements_after"))
    )
    assert collect_tuples(totals_df) == [(2_000, 1, 200_001)]


def test_task_can_write_more_partitions_than_max_open_files(spark, out_dir):
    num_days = MAX_OPEN_FILES + 5
    day_col = F.date_add(F.lit(jan(1)), (F.col("id") % num_days).cast("int"))
    df = spark.range(3 * num_days, numPartitions=1).withColumn("log_dt", day_col)
    assert sorted(
        collect_tuples(overwrite_day_partitions(df, out_dir, regroup=False))
    ) == collect_tuples(df)
    assert len(list_data_files(out_dir)) == num_days


def test_session_config_is_restored_after_last_write(spark, configure):
    with pytest.raises(OSError), keeping_files_open(spark, 5):
        with keeping_files_open(spark, 5):
            pass
        assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "5"
        raise OSError
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None

    configure({MAX_WRITERS_CONFIG_KEY: "0"})
    with keeping_files_open(spark, 5):
        assert spark.conf.get(MAX_WRITERS_CONFIG_KEY) == "0"
    assert spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) == "0"
