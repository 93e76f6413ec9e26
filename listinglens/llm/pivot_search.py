"""Link all 64-bit fingerprints within a given Hamming distance, using pivot distance tables.

Each fingerprint's distances to a set of reference fingerprints (pivots) are computed once. By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their distance. A pair is pruned if its largest such difference exceeds the limit, and
only the remaining candidates are compared exactly.

Each table is searched within a single task, so fingerprints are first partitioned into overlapping
cells of bounded size. By the pigeonhole principle every close pair shares a cell: two fingerprints
that differ in at most k bits agree on at least one of k + 1 disjoint sets of bits. Oversized cells,
caused by a large corpus or many near-duplicates of a text, are split again on their remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.characters import mix_hash
from listinglens.llm.tasks import prepare_workers
from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.workspace import materialize

# A cell holds the fingerprints whose bits outside the ``free`` mask equal ``fixed``.
_CELL_KEYS = ["free", "fixed"]
_MEMBER_SCHEMA = "free BIGINT, fixed BIGINT, fingerprint BIGINT"


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    pivots: int = 32,
    max_cell_size: int = 2048,
) -> DataFrame:
    """Return ``source, target`` edges spanning the connected components of close fingerprints.

    Two fingerprints are close if they differ in at most ``max_distance`` bits. ``fingerprint``
    values must be distinct and non-null. Every close pair is found, but each cell emits its
    components as star graphs, so it has fewer edges than members. ``pivots`` and ``max_cell_size``
    only affect performance.
    """
    # A cell with at most max_distance free bits cannot be split, so it must fit in max_cell_size.
    if max_distance < 0 or 2**max_distance > max_cell_size or pivots < 1:
        raise ValueError("Needs a pivot, and 1 <= 2 ** max_distance <= max_cell_size")
    prepare_workers(fingerprints.sparkSession)
    pivot_hashes = mix_hash(np.arange(1, pivots + 1, dtype=np.uint64))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, hashes in _rebatch_by_cell(batches):
            roots = _find_component_roots(
                len(hashes),
                find_close_pairs(cell_ids, hashes, pivot_hashes, max_distance),
            )
            edges = np.array([hashes, hashes[roots]]).view(np.int64)[
                :, hashes != hashes[roots]
            ]
            yield pa.record_batch(list(edges), ["source", "target"])

    members = _partition_into_cells(fingerprints, max_distance, max_cell_size)
    by_cell = members.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS)
    return by_cell.mapInArrow(find_edges, "source BIGINT, target BIGINT")


def find_close_pairs(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for fingerprints in the same cell and within ``max_distance``."""
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ pivots).astype(np.int8)
    # Sort by cell and distance to the first pivot so that a row's candidates directly follow it.
    sort_keys = cell_ids * (65 + max_distance) + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    fingerprints = fingerprints[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    left, offset = np.arange(len(fingerprints)), 1
    while len(left := left[left + offset < window_ends[left]]):
        lower_bounds = np.abs(
            pivot_distances[left] - pivot_distances[left + offset]
        ).max(axis=1)
        candidates = left[lower_bounds <= max_distance]
        distances = np.bitwise_count(
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        )
        matches = candidates[distances <= max_distance]
        yield order[matches], order[matches + offset]
        offset += 1


def _find_component_roots(
    num_nodes: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    for sources, targets in pairs:
        while not np.array_equal(left := roots[sources], right := roots[targets]):
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
    return roots


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> DataFrame:
    pending = fingerprints.select(F.lit(-1).cast("long").alias("free"), "fingerprint")
    completed = []
    while True:
        members = materialize(_split_cells(pending, max_distance + 1))
        cell_sizes = members.groupBy(*_CELL_KEYS).count()
        oversized_cells = broadcast_if_small(
            cell_sizes.filter(F.col("count") > max_size).select(*_CELL_KEYS)
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, completed, members)
        completed.append(members.join(oversized_cells, _CELL_KEYS, "left_anti"))
        pending = members.join(oversized_cells, _CELL_KEYS, "left_semi")


def _split_cells(members: DataFrame, num_splits: int) -> DataFrame:
    """Replicate each member into ``num_splits`` subcells that fix disjoint sets of its free bits."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks, mask_indices = np.unique(batch["free"], return_inverse=True)
            submasks = np.array(
                [_split_bit_mask(mask, num_splits) for mask in masks.tolist()],
                dtype=np.uint64,
            )
            fingerprints = batch["fingerprint"].to_numpy()
            for submask in submasks.view(np.int64).T:
                free = (masks & ~submask)[mask_indices]
                yield pa.record_batch(
                    [free, fingerprints & ~free, fingerprints],
                    [*_CELL_KEYS, "fingerprint"],
                )

    return members.mapInArrow(split_batches, _MEMBER_SCHEMA)


def _split_bit_mask(mask: int, num_splits: int) -> list[int]:
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [sum(bits[i::num_splits]) for i in range(num_splits)]


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch rows sorted by cell into cell ids and fingerprints, so that no cell spans batches."""
    carryover = np.empty((3, 0), dtype=np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                carryover,
                np.array([batch[name] for name in (*_CELL_KEYS, "fingerprint")]),
            ]
        )
        is_new_cell = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        cell_ids = np.concatenate([[0], np.cumsum(is_new_cell)])
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        yield cell_ids[:last_cell_start], rows[2, :last_cell_start].view(np.uint64)
        carryover = rows[:, last_cell_start:]
    yield np.zeros(carryover.shape[1], dtype=np.int64), carryover[2].view(np.uint64)
