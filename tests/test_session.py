from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from listinglens.session import meanwhile


def test_background_action_runs_concurrently_with_block(spark):
    barrier = Barrier(2, timeout=30)
    with meanwhile(spark, barrier.wait) as future:
        caller_index = barrier.wait()
    assert future.done() and {caller_index, future.result()} == {0, 1}


def test_background_action_inherits_job_tags_for_cancellation(spark):
    sc = spark.sparkContext
    sc.addJobTag("nightly")
    try:
        with meanwhile(spark, sc.getJobTags) as future:
            assert "nightly" in future.result()
    finally:
        sc.removeJobTag("nightly")


def test_background_action_error_is_raised_on_result(spark):
    failing_df = spark.range(1).select(F.raise_error("no shops today"))
    with meanwhile(spark, failing_df.collect) as future:
        assert spark.range(3).count() == 3
    with pytest.raises(Exception, match="no shops today"):
        future.result()


def test_waits_for_background_action_when_block_raises(spark):
    with pytest.raises(ValueError), meanwhile(spark, spark.range(5).count) as future:
        raise ValueError
    assert future.done() and future.result() == 5
