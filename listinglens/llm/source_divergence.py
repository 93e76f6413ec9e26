"""Measure vocabulary divergence between sources and find each source's overrepresented terms.

A *group* is the set of documents from one source in one language. Its smoothed term distribution
is stored as *shares*, fixed-point integers scaled by ``SCALE``, so results are exact and do not
depend on summation order. The divergence between two groups is Pearson's chi-squared over the
language's vocabulary.

The sum is computed like a sparse matrix product (Gustavson 1978): a group's terms are looked up in
an inverted index and scattered into a dense row with one entry per peer. Pairs of postings are
never materialized as rows. The index is partitioned into tiles of bounded size, by term shard and
by block of groups, so neither a very large source nor a frequent term causes task skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.characters import concat_ranges
from listinglens.llm.tasks import prepare_workers, iter_batch_slices
from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.workspace import materialize_as_parquet

SCALE = 1_000_000_000
GROUPS_PER_BLOCK = 256
POSTINGS_PER_TILE = 100_000

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "low_block", "high_block", "shard"]
# Lowercases A-Z and maps every UTF-8 byte that cannot be part of a term to a space.
_TERM_TRANSLATION_TABLE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class TermDistributions:
    """The term distributions of all groups.

    Attributes:
        groups: One row per ``lang, source``, with its ``baseline`` (the smoothed share of an
            unseen term), its number of ``postings``, and the language's ``vocabulary`` size.
        postings: ``lang, source, term, share, lang_share`` for each term that occurs in a group.
    """

    groups: DataFrame
    postings: DataFrame


def audit_sources(
    docs: DataFrame, *, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Report pairwise divergences and overrepresented terms for each source.

    Reads ``text, lang, source`` from ``docs`` and returns ``lang, source, part, item, value, rank``.
    Rows where ``part`` is ``pair`` come from :func:`peer_divergences`, with the peer as ``item``.
    Rows where it is ``term`` come from :func:`top_overrepresented_terms`. Ranks start at 1 in
    descending order of value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A group with no terms is compared
    as a uniform distribution, and a language with a single source has no pairs. Long texts are not
    truncated, and duplicate rows are all counted. Other columns are ignored, and empty input yields
    empty output.
    """
    distributions = compute_term_distributions(docs, min_documents=min_documents)
    parts = {
        "pair": peer_divergences(distributions),
        "term": top_overrepresented_terms(distributions, top_terms),
    }
    pairs, terms = (
        df.toDF(*_GROUP_KEYS, "item", "value", "rank").withColumn("part", F.lit(part))
        for part, df in parts.items()
    )
    return pairs.union(terms).select(*_GROUP_KEYS, "part", "item", "value", "rank")


def compute_term_distributions(
    docs: DataFrame, *, min_documents: int = 3
) -> TermDistributions:
    """Compute each group's term distribution with add-one smoothing.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. Only terms that
    appear in at least ``min_documents`` documents of their language are counted. A term with c of N
    total occurrences, in a vocabulary of size V, has the share 1 + SCALE * (c + 1) // (N + V).
    """
    docs = docs.select(*_GROUP_KEYS, "text").fillna("")
    term_window = Window.partitionBy("lang", "term")
    counts = materialize_as_parquet(
        _count_terms(docs)
        .withColumn("lang_count", F.sum("count").over(term_window))
        .withColumn("documents", F.sum("documents").over(term_window))
        .withColumn("is_first", F.col("source") == F.min("source").over(term_window))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )

    # Add a row with a null count for each document so that groups with no terms are included.
    stats = counts.unionByName(
        docs.select(*_GROUP_KEYS), allowMissingColumns=True
    ).groupBy(*_GROUP_KEYS)
    stats = stats.agg(
        F.zeroifnull(F.sum("count")).alias("total"),
        F.count("count").alias("postings"),
        F.count_if("is_first").alias("vocabulary"),
    )
    lang_window = Window.partitionBy("lang")
    stats = broadcast_if_small(
        stats.withColumn("lang_total", F.sum("total").over(lang_window))
        .withColumn("vocabulary", F.sum("vocabulary").over(lang_window))
        .withColumn("baseline", _scaled_proportion("0", "total"))
    )
    share_cols = {
        "share": _scaled_proportion("count", "total"),
        "lang_share": _scaled_proportion("lang_count", "lang_total"),
    }
    return TermDistributions(
        groups=stats.select(*_GROUP_KEYS, "baseline", "postings", "vocabulary"),
        postings=counts.join(stats, _GROUP_KEYS)
        .withColumns(share_cols)
        .select(*_GROUP_KEYS, "term", *share_cols),
    )


def top_overrepresented_terms(
    distributions: TermDistributions, places: int
) -> DataFrame:
    """Return ``lang, source, term, value, rank`` for each group's top ``places`` terms.

    Terms are ranked by how overrepresented they are in the group relative to its language.
    """
    value = F.expr("(share - lang_share) * (share - lang_share) DIV lang_share").alias(
        "value"
    )
    overrepresented = distributions.postings.filter("share > lang_share").select(
        *_GROUP_KEYS, "term", value
    )
    return _with_rank(overrepresented, "term").filter(F.col("rank") <= places)


def peer_divergences(distributions: TermDistributions) -> DataFrame:
    """Return ``lang, source, peer, value, rank`` for each ordered pair of same-language sources.

    The value is the sum of ``(p - q) ** 2 // q`` over the vocabulary, where q is the peer's share.
    """
    prepare_workers(distributions.groups.sparkSession)
    layout = broadcast_if_small(_assign_blocks(distributions.groups))
    block_lookup = layout.select(*_GROUP_KEYS, "block", "blocks", "shards")
    postings = distributions.postings.join(block_lookup, _GROUP_KEYS)
    postings = _replicate_to_tiles(
        postings, F.pmod(F.xxhash64("term"), "shards"), "term", "share"
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    groups = _replicate_to_tiles(layout, all_shards, "block", "baseline", "vocabulary")

    tiles = groups.groupBy(*_TILE_KEYS).cogroup(postings.groupBy(*_TILE_KEYS))
    partial_sums = tiles.applyInArrow(
        _compute_tile_sums, "lang STRING, source STRING, peer STRING, value BIGINT"
    )
    return _with_rank(
        partial_sums.groupBy(*_GROUP_KEYS, "peer").agg(F.sum("value").alias("value")),
        "peer",
    )


class TermIndex:
    """Inverted index over the postings of a set of peers. Peer and term ids are zero-based."""

    def __init__(
        self,
        peers: np.ndarray,
        terms: np.ndarray,
        shares: np.ndarray,
        baselines: np.ndarray,
    ) -> None:
        term_order = np.argsort(terms)
        self._terms = terms[term_order]
        self._peers = peers[term_order]
        self._shares = shares[term_order]
        self._baselines = baselines
        # Most terms are rare, so each peer's postings have only a few distinct share values.
        share_peer_keys, self._repeats = np.unique(
            shares * len(baselines) + peers, return_counts=True
        )
        self._level_shares, self._level_peers = np.divmod(
            share_peer_keys, max(len(baselines), 1)
        )

    def row(self, terms: np.ndarray, shares: np.ndarray, baseline: int) -> np.ndarray:
        """Return a group's divergence from each peer, minus its value if both had no terms."""
        baseline_chi2 = _chi_squared(baseline, self._baselines)

        # First, assume no shared terms and score each posting against the other side's baseline.
        unique_shares, counts = np.unique(shares, return_counts=True)
        row = counts @ (
            _chi_squared(unique_shares[:, None], self._baselines) - baseline_chi2
        )
        peer_only_chi2 = (
            _chi_squared(baseline, self._level_shares)
            - baseline_chi2[self._level_peers]
        )
        np.add.at(row, self._level_peers, self._repeats * peer_only_chi2)

        # Then scatter-add a correction for shared terms, replacing their assumed contribution.
        starts = self._terms.searchsorted(terms)
        lengths = self._terms.searchsorted(terms, side="right") - starts
        matches = concat_ranges(starts, lengths)
        peer = self._peers[matches]
        p = np.repeat(shares, lengths)
        q = self._shares[matches]
        assumed_chi2 = (
            _chi_squared(p, self._baselines[peer])
            + _chi_squared(baseline, q)
            - baseline_chi2[peer]
        )
        np.add.at(row, peer, _chi_squared(p, q) - assumed_chi2)
        return row


def _count_terms(docs: DataFrame) -> DataFrame:
    """Return ``lang, source, term, count, documents``, pre-aggregating before the shuffle."""
    prepare_workers(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_batch_terms(batch[chunk])
            for batch in batches
            for chunk in iter_batch_slices(batch["text"])
        )

    schema = "lang STRING, source STRING, term STRING, count BIGINT, documents BIGINT"
    grouped = docs.mapInArrow(count_partition, schema).groupBy(*_GROUP_KEYS, "term")
    return grouped.agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute :func:`_count_terms` for one batch, using a single sort of all its terms."""
    batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    group_keys = batch.select(_GROUP_KEYS)
    is_new_group = pc.or_(
        *(pc.not_equal(column[1:], column[:-1]) for column in group_keys.columns)
    )
    group_ids = np.cumsum([0, *is_new_group.to_pylist()])

    texts = [
        raw.translate(_TERM_TRANSLATION_TABLE)
        for raw in batch["text"].cast(pa.binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    keys = (
        encoded.indices.to_numpy().astype(np.int64) << 32
        | tokens.value_parent_indices().to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)

    term_ids, row_ids = keys >> 32, keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(
        np.diff(term_ids << 32 | group_ids[row_ids], prepend=-1)
    )
    term_counts = (
        group_keys.take(row_ids[run_starts])
        .append_column("term", encoded.dictionary.take(term_ids[run_starts]))
        .append_column("count", pa.array(np.add.reduceat(counts, run_starts)))
        .append_column("documents", pa.array(np.diff(run_starts, append=len(keys))))
    )
    return term_counts.filter(pc.not_equal(term_counts["term"], ""))


def _scaled_proportion(count: str, total: str) -> Column:
    """Compute a smoothed share in DECIMAL, as a long would overflow at about 9e9 occurrences."""
    scaled = f"CAST({count} + 1 AS DECIMAL(20)) * {SCALE}"
    return F.expr(f"1 + {scaled} DIV greatest({total} + vocabulary, 1)")


def _chi_squared(p: np.ndarray | int, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _with_rank(rows: DataFrame, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), tiebreak_col)
    return rows.withColumn("rank", F.row_number().over(window))


def _assign_blocks(groups: DataFrame) -> DataFrame:
    """Add each group's ``block`` and its language's number of ``blocks`` and ``shards``."""
    lang_window = Window.partitionBy("lang")
    max_block_postings = F.max("block_postings").over(lang_window)
    return (
        groups.withColumn(
            "blocks", F.ceil(F.count("*").over(lang_window) / GROUPS_PER_BLOCK)
        )
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn(
            "block_postings",
            F.sum("postings").over(Window.partitionBy("lang", "block")),
        )
        .withColumn("shards", F.floor(max_block_postings / POSTINGS_PER_TILE) + 1)
    )


def _replicate_to_tiles(rows: DataFrame, shard: Column, *columns: str) -> DataFrame:
    """Replicate each row once per block pair that includes its block, including the self-pair."""
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = rows.withColumn("shard", shard).withColumn("other", other_block)
    block_pair = {
        "low_block": F.least("block", "other"),
        "high_block": F.greatest("block", "other"),
    }
    return replicated.withColumns(block_pair).select(*_TILE_KEYS, "source", *columns)


def _compute_tile_sums(
    tile: tuple[pa.Scalar, ...], groups: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute one term shard's contribution to the divergences between the groups of two blocks."""
    lang, low_block, high_block, shard = (key.as_py() for key in tile)
    sources = groups["source"].combine_chunks()
    blocks = groups["block"].to_numpy()
    baselines = groups["baseline"].to_numpy()
    group_ids = pc.index_in(postings["source"], sources).to_numpy()
    term_ids = postings["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    shares = postings["share"].to_numpy()

    # Only shard 0 adds the baseline divergence for the whole vocabulary. Every shard then adds the
    # corrections for its own terms.
    vocab_size = groups["vocabulary"][0].as_py() if shard == 0 else 0
    sums = vocab_size * _chi_squared(baselines[:, None], baselines)
    peer_blocks = low_block + high_block - blocks
    for block in {low_block, high_block}:
        in_block = blocks[group_ids] == block
        index = TermIndex(
            group_ids[in_block], term_ids[in_block], shares[in_block], baselines
        )
        for group in np.flatnonzero(peer_blocks == block):
            in_group = group_ids == group
            sums[group] += index.row(
                term_ids[in_group], shares[in_group], baselines[group]
            )

    group, peer = np.nonzero(
        (peer_blocks[:, None] == blocks) & ~np.eye(len(blocks), dtype=bool)
    )
    pairs = {
        "source": sources.take(group),
        "peer": sources.take(peer),
        "value": sums[group, peer],
    }
    return pa.table({"lang": pa.repeat(lang, len(group)), **pairs})
