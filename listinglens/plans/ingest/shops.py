"""Maintain the current shop table and its version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens.operators.shop_changes import changes, latest, build_shop_history
from listinglens.sources.stored import VersionedOutput
from listinglens.sources.tables import read_tables
from listinglens.sources.workspace import resolve_job_dir


def upsert_shop_updates(
    shops: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert a batch of updates into the shop table in ``output_dir``; return non-deleted shops.

    The table keeps each shop's latest change, including delete tombstones. A stale or duplicate
    update therefore cannot overwrite newer values or restore a deleted shop.
    """
    table = VersionedOutput(shops.sparkSession, output_dir)
    batch = changes(shops, updates)
    latest_changes = table.write(
        latest(table.read(batch.schema).unionByName(batch), "shop_no")
    )
    return latest_changes.filter(F.col("state").isNotNull()).select(
        "shop_no",
        "state.*",
        F.col("update_id").alias("last_update_id"),
        F.col("changed_at").alias("last_changed_at"),
    )


def shops_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored shop table."""
    shops, updates = read_tables(spark, data_dir, "shops", "shop_updates")
    return upsert_shop_updates(
        shops, updates, resolve_job_dir(spark, out_dir, "current_shops")
    )


def shop_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each shop with its validity interval (SCD Type 2)."""
    history = build_shop_history(*read_tables(spark, data_dir, "shops", "shop_updates"))
    return VersionedOutput(
        spark, resolve_job_dir(spark, out_dir, "shop_history")
    ).write(history)
