"""Connected components and PageRank over edge lists. Every iteration is checkpointed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.operators.joins import (
    replicate_across_salts,
    assign_salt,
    broadcast_if_small,
)
from listinglens.sources.workspace import materialize, materialize_with_sums

# Target edges per task, and the number of Arrow batches (10,000 rows each) held in memory at once.
EDGES_PER_TASK = 250_000
_BATCHES_PER_CHUNK = 200

# PageRank broadcasts node values only if the node count is within this limit.
MAX_BROADCAST_NODES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for undirected ``source, target`` edges of string or integer IDs.

    Each component is labelled with an arbitrary member node. Isolated nodes need a self-loop.

    Each task contracts its edges into stars around local roots. A node seen by several tasks links
    their roots, and those links form the next, smaller graph. Roots are chosen by a differently
    salted hash in each iteration, so even a long chain shrinks by a constant factor every time.
    """
    parent_levels = []
    while True:
        stars = materialize(_contract_local_components(edges, salt=len(parent_levels)))
        # A hub has a row from every task. Materialize both sides so the skewed join can be split.
        parent_levels.append(
            materialize(stars.groupBy("node").agg(F.min("root").alias("component")))
        )
        root_links = stars.join(parent_levels[-1], "node").filter(
            F.col("root") != F.col("component")
        )
        edges = (
            root_links.select("root", "component").distinct().toDF("source", "target")
        )
        edges, edge_count = materialize_with_sums(edges, F.lit(1))
        if edge_count == 0:
            break
        # Range partitioning colocates a node's edges, unless there are too many for one task.
        num_tasks = _num_tasks(edge_count)
        range_partitioned = edges.repartitionByRange(num_tasks, "target", "source")
        edges = range_partitioned if num_tasks > 1 else edges.coalesce(1)

    labels = parent_levels.pop()
    while parent_levels:
        final_labels = broadcast_if_small(labels.toDF("component", "final"))
        joined = parent_levels.pop().join(final_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _num_tasks(edge_count: int) -> int:
    return max(ceil(edge_count / EDGES_PER_TASK), 1)


def _contract_local_components(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to its ``root``: the connected node with the lowest hash in its chunk."""

    # Nested so that it is serialized by value and executors need not import this package.
    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [chunk["source"], chunk["target"]]
            ).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
            hashes[node_indices] = np.concatenate(
                [chunk["source_hash"], chunk["target_hash"]]
            )
            hash_order = np.argsort(hashes)
            nodes = endpoints.dictionary.take(hash_order)
            sources, targets = np.argsort(hash_order)[node_indices].reshape(2, -1)

            roots = np.arange(len(nodes))
            while not np.array_equal(left := roots[sources], right := roots[targets]):
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(roots, roots[roots]):
                    roots = roots[roots]
            yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})

    hash_columns = {
        f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(salt))
        for endpoint in ("source", "target")
    }
    node_type = edges.schema["source"].dataType.simpleString()
    return edges.withColumns(hash_columns).mapInArrow(
        contract_to_stars, f"node {node_type}, root {node_type}"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return weighted PageRank as ``node, value`` for distinct ``source, target, weight`` edges.

    Every node must be the source of at least one edge, which may have weight 0. Dangling nodes (no
    outgoing weight) distribute their rank uniformly. The dangling and teleport terms are the same
    for all nodes: together they are the rank mass not propagated along edges, which is derived
    from a metric observed while each iteration is written.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    out_weights, node_count = materialize_with_sums(out_weights, F.lit(1))
    normalized_weight = F.zeroifnull(F.try_divide("weight", "total")).alias("share")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", normalized_weight
    )
    # Zero-weight self-loops keep nodes without incoming edges in every iteration.
    transitions = transitions.union(out_weights.select("source", "source", F.lit(0.0)))
    transitions, edge_count = materialize_with_sums(transitions, F.lit(1))

    # Shuffle and cache the edges once so that iterations do not reshuffle them; lost blocks are
    # recomputed from the checkpoint. Edges of high-degree nodes are salted to avoid skew.
    fits_broadcast = node_count <= MAX_BROADCAST_NODES
    partition_key = "target" if fits_broadcast else "source"
    num_salts = F.ceil(F.count("*") / EDGES_PER_TASK).alias("lanes")
    skewed_nodes = broadcast_if_small(
        transitions.groupBy(partition_key).agg(num_salts).filter(F.col("lanes") > 1)
    )
    transitions = assign_salt(transitions, [partition_key], skewed_nodes).repartition(
        _num_tasks(edge_count), partition_key, "lane"
    )
    transitions = transitions.sortWithinPartitions(partition_key, "lane").persist()

    def join_to_edges(ranks: DataFrame) -> DataFrame:
        if fits_broadcast:
            return transitions.join(F.broadcast(ranks), "source")
        return transitions.join(
            replicate_across_salts(ranks, [partition_key], skewed_nodes),
            [partition_key, "lane"],
        )

    inflow = (damping * F.sum(F.col("value") * F.col("share"))).alias("inflow")
    ranks = out_weights.select("source", F.lit(1 / max(node_count, 1)).alias("value"))
    try:
        for _ in range(iterations if node_count else 0):
            inflows = join_to_edges(ranks).groupBy("target").agg(inflow)
            materialized_inflows, total_inflow = materialize_with_sums(
                inflows, "inflow"
            )
            base_rank = (1 - total_inflow) / node_count
            ranks = materialized_inflows.select(
                "target", F.col("inflow") + base_rank
            ).toDF("source", "value")
    finally:
        transitions.unpersist()
    return ranks.toDF("node", "value")
