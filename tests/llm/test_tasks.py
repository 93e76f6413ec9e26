from __future__ import annotations

import pyarrow as pa

from listinglens.llm.tasks import prepare_workers, iter_batch_slices

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_package_is_shipped_once_and_arrow_batch_size_is_bounded(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    prepare_workers(spark)
    prepare_workers(spark)
    assert (
        sum("listinglens-code-" in path for path in spark.sparkContext.listFiles) == 1
    )
    texts_df = spark.range(3_000, numPartitions=1).selectExpr("repeat('x', 10000)")
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "size BIGINT").collect()).size
        < 5_000_000
    )


def test_prepare_workers_does_not_modify_batch_size_config(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: "123456"})
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "123456"
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None


def test_large_batch_is_sliced_on_row_boundaries():
    texts = pa.array([None, *["x" * 1_000_000] * 9, "y" * 9_000_000, ""])
    assert [len(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)] == [
        5,
        4,
        1,
        2,
    ]
