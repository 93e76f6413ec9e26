"""Run streaming queries with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.filesystem import list_dir, join
from listinglens.sources.stored import (
    PartitionedTable,
    ReportTable,
    create_small_df,
    create_empty_df,
)
from listinglens.sources.tables import stream_table
from listinglens.sources.workspace import materialize, materialize_with_sums

# Maps each measure to an aggregate that can also merge partial results, such as sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        every_seconds: Processing-time trigger interval. By default, the query processes all
            available files and stops.
        files_per_batch: Maximum number of new files per table in each micro-batch.
    """

    every_seconds: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(
        self,
        stream_df: DataFrame,
        job_dir: str,
        on_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Run the stream. ``on_batch`` must be idempotent, as the last batch may be replayed."""
        writer = stream_df.writeStream.foreachBatch(on_batch)
        if self.every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every_seconds} seconds")
        writer.start(checkpointLocation=join(job_dir, "checkpoint")).awaitTermination()


@dataclass(frozen=True)
class RunningTotals:
    """Running aggregates grouped by all non-measure columns and partitioned by ``partition``.

    Each partition is double-buffered in two slots. A batch reads the latest slot written by an
    *earlier* batch and overwrites the other. A crash therefore cannot corrupt the state that a
    retry needs, and a replayed batch is not counted twice.
    """

    path: str
    partition: str
    measures: Measures

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch into the state and return the updated totals of the affected partitions."""
        totals_df = aggregate_measures(batch_df, self.measures)
        table = self._table(totals_df)
        metadata = _build_batch_metadata(batch_id, slot=0)
        affected_partitions = None
        if table.exists():
            totals_df = materialize(totals_df)
            affected_partitions = table.partitions_of(totals_df)
            previous_df = table.read(only=affected_partitions).filter(
                F.col("batch_id") < batch_id
            )
            totals_df = self._on_top_of(previous_df, totals_df)
            metadata["slot"] = F.coalesce(1 - F.col("slot"), F.lit(0))
        table.replace(totals_df.withColumns(metadata))
        return (
            table.read(only=affected_partitions)
            .filter(F.col("batch_id") == batch_id)
            .drop(*metadata)
        )

    def partitions(self, spark: SparkSession) -> list[str]:
        """Return the stored partition values as sorted strings."""
        prefix = f"{self.partition}="
        names = list_dir(spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, template_df: DataFrame, only: Collection[str]) -> DataFrame:
        """Read the current totals of the partitions in ``only``.

        ``template_df`` supplies the schema and can be any result of :meth:`add`.
        """
        state_df = self._table(template_df).read(only)
        latest_df = state_df.join(
            self._newest_slots(state_df), [self.partition, "slot"], "left_semi"
        )
        return latest_df.select(*template_df.columns)

    def _table(self, totals_df: DataFrame) -> PartitionedTable:
        template_df = totals_df.withColumns(_build_batch_metadata(0, slot=0))
        return PartitionedTable.like(template_df, self.path, self.partition, "slot")

    def _newest_slots(self, state_df: DataFrame) -> DataFrame:
        latest_slot = F.max_by("slot", "batch_id").alias("slot")
        return broadcast_if_small(state_df.groupBy(self.partition).agg(latest_slot))

    def _on_top_of(self, previous_df: DataFrame, totals_df: DataFrame) -> DataFrame:
        """Merge a batch's totals with the previous state, adding the ``slot`` it was read from."""
        latest_slots_df = self._newest_slots(previous_df)
        base_df = previous_df.join(
            latest_slots_df, [self.partition, "slot"], "left_semi"
        ).select(*totals_df.columns)
        return aggregate_measures(base_df.unionByName(totals_df), self.measures).join(
            latest_slots_df, self.partition, "left"
        )


@dataclass(frozen=True)
class LayeredTotals:
    """Running aggregates for keys that have no natural partition column.

    As in an LSM tree, totals are stored in layers that are merged on read. Each batch becomes the
    top layer and is compacted with those below it while they are at most twice its size. Small
    batches therefore do not rewrite large layers, and n keys need at most log2(n) + 1 layers.

    A layer is written to an unused slot and is committed once the ``stack`` manifest lists it.
    Batches alternate between two manifest partitions, so a retry can still read the previous
    batch's manifest.
    """

    layers: PartitionedTable
    stack: PartitionedTable
    measures: Measures

    @classmethod
    def like(
        cls, events_df: DataFrame, state_dir: str, measures: Measures
    ) -> LayeredTotals:
        spark = events_df.sparkSession
        template_df = aggregate_measures(
            create_empty_df(spark, events_df.schema), measures
        ).withColumn("slot", F.lit(0))
        group_keys = [name for name in events_df.columns if name not in measures]
        manifest_schema = StructType.fromDDL(
            "slot INT, size LONG, batch_id LONG, turn INT"
        )
        return cls(
            PartitionedTable.like(
                template_df, join(state_dir, "layers"), "slot", sort_by=group_keys
            ),
            PartitionedTable(
                spark, join(state_dir, "stack"), manifest_schema, ["turn"]
            ),
            measures,
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the state. Batch IDs must be consecutive, as in a streaming query."""
        sizes = self._sizes(self.stack.read().filter(F.col("batch_id") < batch_id))
        totals_df, size = materialize_with_sums(
            aggregate_measures(batch_df, self.measures), F.lit(1)
        )
        if size:
            slot = min(set(range(len(sizes) + 1)) - sizes.keys())
            compacted_slots = []
            while (
                sizes and sizes[smallest_slot := min(sizes, key=sizes.get)] <= 2 * size
            ):
                compacted_slots.append(smallest_slot)
                size += sizes.pop(smallest_slot)
            layer_df = aggregate_measures(
                totals_df.unionByName(self._read(compacted_slots)), self.measures
            )
            self.layers.replace(layer_df.withColumn("slot", F.lit(slot)), regroup=False)
            sizes[slot] = self._read([slot]).count()
        entries = [{"slot": slot, "size": size} for slot, size in sizes.items()]
        manifest_df = create_small_df(
            batch_df.sparkSession, entries, "slot INT, size LONG"
        )
        self.stack.replace(
            manifest_df.withColumns(_build_batch_metadata(batch_id, turn=batch_id % 2)),
            regroup=False,
        )

    def read(self) -> DataFrame:
        return aggregate_measures(
            self._read(self._sizes(self.stack.read())), self.measures
        )

    def _read(self, slots: Collection[int]) -> DataFrame:
        return self.layers.read(only=list(map(str, slots))).drop("slot")

    @staticmethod
    def _sizes(manifests_df: DataFrame) -> dict[int, int]:
        """Return the row count of each slot in the latest manifest."""
        entries = manifests_df.collect()
        latest_batch_id = max((entry.batch_id for entry in entries), default=None)
        return {
            entry.slot: entry.size
            for entry in entries
            if entry.batch_id == latest_batch_id
        }


def aggregate_measures(df: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate the measures, grouping by all other columns."""
    group_keys = [name for name in df.columns if name not in measures]
    return df.groupBy(*group_keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
    )


def _build_batch_metadata(batch_id: int, **extra_values: int) -> dict[str, Column]:
    extra_columns = {name: F.lit(value) for name, value in extra_values.items()}
    return {"batch_id": F.lit(batch_id).cast("long"), **extra_columns}


def maintain_aggregate_table(
    events_df: DataFrame,
    job_dir: str,
    trigger_config: TriggerConfig,
    partition_col: str,
    measures: Measures,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Maintain and return ``job_dir/table``: the stream's totals with ``transform`` applied.

    ``transform`` must handle each partition independently, as it only receives those affected by a
    batch. The partition column must be low-cardinality and non-null, such as a date.
    """
    totals = RunningTotals(join(job_dir, "totals"), partition_col, measures)
    template_df = transform(create_empty_df(events_df.sparkSession, events_df.schema))
    table = ReportTable.like(template_df, join(job_dir, "table"), partition_col)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_df = totals.add(batch_df, batch_id)
        table.publish(
            transform(updated_df), updated_df.select(partition_col).distinct()
        )

    trigger_config.run(events_df, job_dir, process_batch)
    return table.read()


def one() -> Column:
    """Return a literal 1 for counting rows, cast to long to match the type of its sum."""
    return F.lit(1).cast("long")
