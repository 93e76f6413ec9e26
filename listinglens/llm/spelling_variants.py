"""Map rare spelling variants to a frequent word at edit distance 1.

Each word is encoded as a binary vector with one bit per letter occurrence (first "a", second "a",
and so on), so a single edit flips at most two bits. Following PartEnum (Arasu, Ganti and Kaushik
2006), the bits are split into parts, and a word gets one signature for each projection that omits
two parts. Words one edit apart share a signature, so an equi-join finds every candidate pair and
an edit distance check removes the false positives.

Signatures alone cannot prevent skew in that join, because anagrams share all their signatures.
Words are therefore first assigned to overlapping cells of bounded size, keyed by length and edit
position: if the edit is in the first half of a word, the second halves must match, and vice versa.
Oversized cells are split recursively. Each pair is emitted only by the cell that covers its first
differing position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.characters import code_points, concat_ranges, mix_hash
from listinglens.llm.columns import named_struct
from listinglens.llm.tasks import apply_to_text, prepare_workers
from listinglens.operators.joins import broadcast_if_small
from listinglens.sources.workspace import materialize_with_sums, materialize_as_parquet

LATIN_LETTERS = r"A-Za-z\xC0-\xFF"
MAX_WORDS_PER_CELL = 512

_SIGNATURE_PARTS = 5
_MAX_BIT_FLIPS = 2
_WORDS_PER_JOIN = 4_096


def word_occurrences(
    docs: DataFrame, *, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of ``letters`` at least ``min_length`` long.

    ``letters`` is the body of a regex character class. A-Z are lowercased before matching. Texts
    are not truncated, and null or empty texts produce no words. Duplicate rows are processed
    separately, other columns are ignored, and empty input returns an empty result.
    """
    pattern = re.compile(f"[{letters}]{{{min_length},}}")
    words = apply_to_text(docs.sparkSession, _words_in, pattern, "ARRAY<STRING>")
    return docs.select("doc_id", F.explode(words).alias("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: int = 10,
) -> DataFrame:
    """Group spelling variants, given one row per occurrence of a ``word``.

    Returns ``word, form, root, n, n_near, form_n`` for each word that has at least ``min_length``
    code points and occurs ``n`` >= ``min_count`` times. ``n_near`` counts its neighbors: the
    returned words that differ by exactly one inserted, deleted or substituted code point. ``form``
    is the most frequent neighbor, with ties broken by lowest code-point order, provided its count
    ``form_n`` is at least ``min_ratio`` times ``n``; otherwise both are null. ``root`` is the last
    word in the chain of forms, or the word itself if it has no form.

    Null and empty words are skipped, and there is no maximum word length. Other columns are
    ignored, and empty input returns an empty result.
    """
    if min_length < 1 or min_ratio < 2:
        raise ValueError(
            "A word has at least one letter, and its form is at least twice as common"
        )
    eligible_words = occurrences.select("word").filter(F.length("word") >= min_length)
    counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize_as_parquet(counts.filter(F.col("n") >= min_count))

    def build_edge(word: str, n: str, other: str, other_n: str) -> Column:
        candidate = named_struct(rarity=-F.col(other_n), form=F.col(other))
        meets_ratio = F.col(other_n) >= min_ratio * F.col(n)
        return named_struct(word=F.col(word), offer=F.when(meets_ratio, candidate))

    edges = build_edge("word", "n", "other", "other_n"), build_edge(
        "other", "other_n", "word", "n"
    )
    neighbors = find_one_edit_pairs(words).select(F.inline(F.array(*edges)))
    # After the union, n is null only on neighbor rows, so counting nulls counts the neighbors.
    grouped = words.unionByName(neighbors, allowMissingColumns=True).groupBy("word")
    word_forms = grouped.agg(
        F.min("offer").form.alias("form"),
        F.max("n").alias("n"),
        F.count_if(F.col("n").isNull()).alias("n_near"),
        (-F.min("offer").rarity).alias("form_n"),
    )
    resolved = _with_roots(materialize_as_parquet(word_forms), min_ratio * min_count)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return ``word, n, other, other_n`` once for each pair of words at edit distance 1.

    ``words`` should be materialized and have the columns ``word, n``.
    """
    prepare_workers(words.sparkSession)
    by_cell = (
        _assign_cells(words)
        .repartition("cell")
        .sortWithinPartitions("cell", "is_longer")
    )
    schema = "word STRING, n BIGINT, other STRING, other_n BIGINT, end INT"
    candidates = by_cell.mapInArrow(
        lambda batches: map(_find_candidate_pairs, _rebatch_by_cell(batches)), schema
    )
    differs_in_cell = F.left("word", "end") != F.left("other", "end")
    return candidates.filter(
        (F.levenshtein("word", "other", 1) == 1) & differs_in_cell
    ).drop("end")


def _words_in(pattern: re.Pattern, text: str) -> list[str]:
    return pattern.findall(text.encode().lower().decode())


def _assign_cells(words: DataFrame) -> DataFrame:
    """Return ``word, n, is_longer, cell, end``, where each cell covers edits before ``end``.

    A cell is keyed by the length of the shorter word in a pair, so it also contains words that are
    one letter longer. A cell that covers a single edit position cannot be split further, but its
    words differ only at that position, so its size is bounded by the alphabet.
    """
    extra_length = F.col("is_longer").cast("int")
    length = F.length("word") - extra_length
    start = F.col("start")
    end = F.col("end")

    def split_range(members: DataFrame, start: Column, end: Column) -> DataFrame:
        middle = F.shiftright(start + end, 1)
        halves = named_struct(start=start, end=middle), named_struct(
            start=middle, end=end
        )
        return members.select("word", "n", "is_longer", F.inline(F.array(*halves)))

    cell = F.xxhash64(
        length,
        start,
        end,
        F.left("word", start),
        F.substr("word", end + extra_length + 1),
    )
    flagged_words = words.withColumn("is_longer", F.explode(F.lit([False, True])))
    members, assigned_dfs = split_range(flagged_words, F.lit(0), length + 1), []
    while True:
        members = members.withColumn("cell", cell)
        cell_sizes = members.filter(end - start > 1).groupBy("cell").count()
        oversized = broadcast_if_small(
            cell_sizes.filter(F.col("count") > MAX_WORDS_PER_CELL).select("cell")
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, members).drop("start")
        assigned_dfs.append(members.join(oversized, "cell", "left_anti"))
        members = split_range(
            materialize_as_parquet(members.join(oversized, "cell", "left_semi")),
            start,
            end,
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by cell into batches of a few thousand, without splitting any cell."""
    pending = []
    for batch in batches:
        for start in range(0, len(batch), _WORDS_PER_JOIN):
            members = pa.concat_batches(
                [*pending, batch[start : start + _WORDS_PER_JOIN]]
            )
            cells = members["cell"].to_numpy()
            if last_cell_start := cells.searchsorted(cells[-1]):
                yield members[:last_cell_start]
            pending = [members[last_cell_start:]]
    yield from pending


def _find_candidate_pairs(members: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct pairs that share a cell and a signature, with the shorter word first."""
    projections, sketches = _letter_vectors(members["word"])
    full_hash = projections.sum(axis=0) + members["cell"].to_numpy().view(np.uint64)
    is_longer = members["is_longer"].to_numpy(zero_copy_only=False)
    pairs = np.empty(0, dtype=np.int64)
    for omitted_parts in combinations(projections, _MAX_BIT_FLIPS):
        left, right = _equi_join(full_hash - sum(omitted_parts), ~is_longer)
        is_close = np.bitwise_count(sketches[left] ^ sketches[right]) <= _MAX_BIT_FLIPS
        pairs = np.sort(
            np.concatenate([pairs, left[is_close] * len(members) + right[is_close]])
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    word, other = (members.take(indices) for indices in np.divmod(pairs, len(members)))
    columns = [word["word"], word["n"], other["word"], other["n"], word["end"]]
    return pa.record_batch(columns, ["word", "n", "other", "other_n", "end"])


def _letter_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-part hashes of each word's bit vector, and a 64-bit XOR sketch of it."""
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(words))
    letters = np.sort(word_indices << 32 | code_points("".join(words.tolist())))
    occurrence_ranks = np.arange(len(letters)) - letters.searchsorted(letters)
    bit_hashes = mix_hash(
        (occurrence_ranks << 32 | letters & 0xFFFFFFFF).view(np.uint64)
    )
    projections = np.zeros((_SIGNATURE_PARTS, len(words)), dtype=np.uint64)
    np.add.at(projections, (bit_hashes % _SIGNATURE_PARTS, word_indices), bit_hashes)
    word_offsets = word_indices.searchsorted(np.arange(len(words)))
    return projections, np.bitwise_xor.reduceat(
        np.uint64(1) << (bit_hashes >> 58), word_offsets
    )


def _equi_join(
    keys: np.ndarray, left_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Self-join ``keys``, returning the index pairs whose lower index is set in ``left_mask``."""
    order = np.argsort(keys, kind="stable")
    next_positions = np.arange(1, len(keys) + 1)
    match_counts = (
        keys[order].searchsorted(keys[order], side="right") - next_positions
    ) * left_mask[order]
    return (
        np.repeat(order, match_counts),
        order[concat_ranges(next_positions, match_counts)],
    )


def _with_roots(word_forms: DataFrame, min_form_count: int) -> DataFrame:
    """Add ``root`` by pointer jumping.

    Counts grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    could_be_form = F.col("form").isNotNull() & (F.col("n") >= min_form_count)
    pointers = (
        word_forms.filter(could_be_form).select("word", "form").toDF("form", "root")
    )
    changed = True
    while changed:
        joined = pointers.join(pointers.toDF("root", "further"), "root", "left")
        joined, changed = materialize_with_sums(
            joined, F.col("further").isNotNull().cast("long")
        )
        pointers = joined.select("form", F.coalesce("further", "root").alias("root"))
    # Words without a form use the word as join key. It never matches, but avoids skew on null keys.
    keyed = word_forms.withColumn("step", F.coalesce("form", "word"))
    resolved = keyed.join(
        broadcast_if_small(pointers.toDF("step", "root")), "step", "left"
    )
    return resolved.withColumn("root", F.coalesce("root", "step"))
