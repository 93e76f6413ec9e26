"""Build shop history from the shop table snapshot and its change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.times import HOUR, bucket_number
from listinglens.operators.ordering import RunningAggregate, with_running
from listinglens.sources.schemas import SHOP_ATTRIBUTES

DELETE_OP = "D"


def changes(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the snapshot and the CDC feed as ``shop_no, changed_at, update_id, state``.

    ``state`` holds the attributes after the change, or null after a delete. Snapshot rows have a
    null timestamp and update ID, so they sort before every update.
    """
    state = F.struct(*SHOP_ATTRIBUTES)
    cdc_rows = updates.select(
        "shop_no",
        "changed_at",
        "update_id",
        F.when(F.col("change_kind") != DELETE_OP, state).alias("state"),
    )
    snapshot_rows = shops.select("shop_no", state.alias("state"))
    return cdc_rows.unionByName(snapshot_rows, allowMissingColumns=True)


def latest(shop_changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest of the :func:`changes` per key, regardless of input order or duplicates."""
    value_columns = [
        name for name in ("changed_at", "update_id", "state") if name not in keys
    ]
    latest_changes = shop_changes.groupBy(*keys).agg(
        F.max(F.struct(*value_columns)).alias("last")
    )
    return latest_changes.select(*keys, "last.*")


def hour_bucket(timestamp: Column) -> Column:
    """Bucket timestamps by hour. Nulls (snapshot rows) map to -1 so they sort first."""
    return F.coalesce(bucket_number(timestamp, HOUR), F.lit(-1))


def build_shop_history(shops: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each shop, with versions valid in ``[valid_from, valid_to)``.

    No-op updates do not create a version, and a delete leaves a gap.
    """
    changed_at = F.col("changed_at")
    state = F.col("state")

    def with_running_by_shop(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        return with_running(
            df, ["shop_no"], ["changed_at"], hour_bucket(changed_at), **aggregates
        )

    changes_with_previous = with_running_by_shop(
        latest(changes(shops, updates), "shop_no", "changed_at"),
        previous=RunningAggregate.greatest_before(F.struct(changed_at, state)),
    )
    state_changes = changes_with_previous.filter(
        ~state.eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    versions = with_running_by_shop(
        state_changes,
        version=RunningAggregate.total(state.isNotNull().cast("int")),
        valid_to=RunningAggregate.least_after(changed_at),
    )
    return versions.filter(state.isNotNull()).select(
        "shop_no",
        F.col("version").cast("int"),
        changed_at.alias("valid_from"),
        "valid_to",
        "state.*",
    )
