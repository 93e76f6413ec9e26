"""SparkSession setup for the CLI and tests, plus tuning and concurrency helpers.

Jobs return the same results in any session. These settings only affect performance and cleanup.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "12g",
    # Tune GC for batch throughput rather than short pauses.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms4g -Xmn2g"
        " -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical codegen stages share compiled code regardless of their position in a plan.
    "spark.sql.codegen.useIdInClassName": "false",
    # With a per-session class loader, tasks would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # Every sort and aggregation in every task zeroes at least one memory page, 64 MB by default.
    "spark.buffer.pageSize": "2m",
    "spark.ui.showConsoleProgress": "false",
    # The log compresses about 15x, so even small files are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_unsorted_write_counts: Counter[SparkSession] = Counter()
_write_counts_lock = threading.Lock()


def build_session(
    app_name: str = "listinglens", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with ``local_cores``."""
    builder = SparkSession.builder.appName(app_name).config(map=_COMMON_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_SETTINGS)
        )
    spark = builder.getOrCreate()
    limit_arrow_batches(spark)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the session's Arrow batches at 4 MB, unless a limit is already configured.

    Several copies of each batch are held outside the executor heap, and Spark's default is 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 4_000_000)


@contextmanager
def keeping_files_open(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily allow ``files`` concurrent writers per task, so partitioned writes skip the sort.

    Spark only exposes this as a session config. A user-set value is left unchanged; otherwise the
    override is reference-counted and unset when the last active context exits.
    """
    with _write_counts_lock:
        owns_config = (
            spark in _unsorted_write_counts
            or spark.conf.get(_MAX_WRITERS_CONFIG_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(_MAX_WRITERS_CONFIG_KEY, files)
            _unsorted_write_counts[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _write_counts_lock:
                _unsorted_write_counts[spark] -= 1
                if not _unsorted_write_counts[spark]:
                    del _unsorted_write_counts[spark]
                    spark.conf.unset(_MAX_WRITERS_CONFIG_KEY)


@contextmanager
def meanwhile[T](spark: SparkSession, action: Callable[[], T]) -> Iterator[Future[T]]:
    """Run a small action in a background thread, so the cluster is not idle during query planning.

    Its jobs inherit the caller's job group, tags and scheduler pool, so they are cancelled with
    the caller's jobs. The context waits for the action on exit, and any exception is raised when
    the future's result is read.
    """
    decorator = inheritable_thread_target(spark)
    # Without pinned thread mode there is nothing to inherit, and no decorator is returned.
    target = decorator(action) if callable(decorator) else action
    with ThreadPoolExecutor(max_workers=1) as pool:
        yield pool.submit(target)
