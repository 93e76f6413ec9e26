"""The shared directory for intermediate results and for jobs without an output directory."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from listinglens.sources import filesystem

logger = logging.getLogger(__name__)

_workspace_dir_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _workspace_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="listinglens-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def resolve_job_dir(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return the job's output directory under ``out_dir``, or a unique one for an ad hoc run."""
    if out_dir is None:
        out_dir = filesystem.join(shared_dir(spark), f"listinglens-{uuid.uuid4().hex}")
    job_dir = filesystem.join(out_dir, job_name)
    logger.info("Output goes to %s", job_dir)
    return job_dir


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, for large DataFrames with simple column names.

    Parquet takes a fraction of a checkpoint's space and allows column pruning downstream.
    """
    spark = df.sparkSession
    path = filesystem.join(shared_dir(spark), f"listinglens-{uuid.uuid4().hex}")
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_sums(
    df: DataFrame, *columns: Column | str
) -> tuple[DataFrame, *tuple[float, ...]]:
    """Like :func:`materialize`, but also return each column's sum, computed in the same pass."""
    observation = Observation()
    sums = {f"total_{i}": F.sum(column) for i, column in enumerate(columns)}
    materialized_df = materialize(
        df.observe(observation, *(sums[name].alias(name) for name in sums))
    )
    metrics = observation.get
    return materialized_df, *(metrics[name] or 0 for name in sums)
