"""Detect benchmark items in training documents using word-level approximate matching.

By the pigeonhole principle, if an item occurs with at most k edits, at least one of any k + 1
disjoint pieces (word n-grams) occurs unchanged. Documents are therefore searched for exact piece
matches, and only the window around each hit is verified against the item, using the bit-parallel
edit distance of Myers (1999). There are no false negatives, and the corpus is not shuffled.

Benchmarks are often templated, so a common phrase could match thousands of items at once. To limit
candidates, each item is indexed by pieces that few other items share, and a vectorized prefilter
discards items with more than k words missing from the window around the hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.characters import (
    HashIndex,
    concat_ranges,
    window_hashes,
    extract_words,
)
from listinglens.llm.columns import named_struct, unique_column_name, with_struct_fields
from listinglens.llm.identity import document_key
from listinglens.llm.lookups import with_lookup
from listinglens.llm.tasks import apply_to_text
from listinglens.sources.workspace import materialize

_LEAKS_SCHEMA = "ARRAY<STRUCT<item_id BIGINT, edits INT, start INT, end INT>>"
# Each distinct piece width costs a pass over every text, and wider pieces are no more selective.
_MAX_PIECE_WORDS = 8
# A piece that occurs at most this many times across all items is effectively unique.
_RARE_PIECE_MAX_FREQUENCY = 4
_SPAN_WORDS = 256


class Occurrence(NamedTuple):
    """A half-open range in a sequence and its edit distance from a pattern."""

    edits: int
    start: int
    end: int


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.2,
    max_block_chars: int = 20_000_000,
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` to ``docs`` by searching for ``items`` (``item_id, text``).

    Texts are compared word by word, ignoring case, whitespace and punctuation. An item of n words
    has leaked if a passage differs from it by at most ``floor(error_rate * n)`` word insertions,
    deletions or substitutions. ``leaks`` holds ``item_id, edits, start, end`` for each leaked item,
    sorted by id. The half-open character range is the closest passage, with ties going to the
    earliest.

    Every item with at least one word is searched. Null and empty items never match, and duplicate
    items count once. Null and empty documents are clean, long documents are not truncated, and each
    row is evaluated independently of its id. If ``items`` is empty all rows are clean, and if
    ``docs`` is empty so is the result.

    Items are broadcast in blocks of at most ``max_block_chars`` characters. Each block requires one
    pass over the documents, and only the leaks are materialized. An item longer than
    ``max_block_chars`` raises ``ValueError``.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must lie in [0, 1)")

    def build_leaks_column(block: Sequence[tuple[int | None, str]]) -> Column:
        index = PieceIndex(block, error_rate)
        return F.sort_array(
            apply_to_text(docs.sparkSession, PieceIndex.leaks_in, index, _LEAKS_SCHEMA)
        )

    def materialize_leaks(block: Sequence[tuple[int | None, str]]) -> DataFrame:
        annotated_df = with_struct_fields(
            docs, named_struct(document=document_key(), leaks=build_leaks_column(block))
        )
        matches_df = annotated_df.select("document", "leaks").filter(
            F.size("leaks") > 0
        )
        return materialize(matches_df.distinct())

    blocks = _iter_item_blocks(items, max_block_chars)
    leaks = build_leaks_column(next(blocks, []))
    extra_leaks_col = unique_column_name(docs, "further_leaks")
    if block_leak_dfs := list(map(materialize_leaks, blocks)):
        by_document = reduce(DataFrame.union, block_leak_dfs).groupBy("document")
        extra_leaks_df = by_document.agg(F.flatten(F.collect_list("leaks")))
        docs = with_lookup(docs, document_key(), extra_leaks_df, extra_leaks_col)
        leaks = F.sort_array(F.concat(leaks, F.coalesce(extra_leaks_col, F.array())))
    annotated_df = with_struct_fields(docs, named_struct(leaks=leaks)).drop(
        extra_leaks_col
    )
    return annotated_df.withColumn("contaminated", F.size("leaks") > 0)


def _iter_item_blocks(
    items: DataFrame, max_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    block, block_chars = [], 0
    distinct_df = (
        items.select("item_id", "text").filter(F.length("text") > 0).distinct()
    )
    for item_id, text in distinct_df.toLocalIterator():
        if len(text) > max_chars:
            raise ValueError(
                f"Item {item_id} has {len(text)} characters; raise max_block_chars"
            )
        if block_chars + len(text) > max_chars:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += len(text)
    if block:
        yield block


class PieceIndex:
    """Inverted index from piece hashes to items, stored with the items' concatenated words."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float
    ) -> None:
        hashed_items = (
            (item_id, extract_words(text.casefold()).hashes) for item_id, text in items
        )
        non_empty_items = [
            (item_id, words) for item_id, words in hashed_items if len(words)
        ]
        self._item_ids = [item_id for item_id, _ in non_empty_items]
        self._lengths = np.array(
            [len(words) for _, words in non_empty_items], dtype=np.int64
        )
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._budgets = (error_rate * self._lengths).astype(np.int64)
        words = np.concatenate(
            [np.empty(0, dtype=np.uint64), *(words for _, words in non_empty_items)]
        )
        self._vocabulary, word_ids = np.unique(words, return_inverse=True)
        self._known_words = HashIndex(self._vocabulary)
        self._numbers = word_ids.astype(np.int32)
        self._index_pieces(words)

    def leaks_in(self, text: str) -> list[tuple[int | None, int, int, int]]:
        words = extract_words(text.casefold())
        leaks = []
        for item, anchors in self._anchors(words.hashes).items():
            pattern = self._vocabulary[self._numbers[self._span(item)]].tolist()
            best_match = _verify_candidates(
                pattern, int(self._budgets[item]), words.hashes, sorted(anchors)
            )
            if best_match is not None:
                span = _to_original_range(
                    text, words.starts[best_match.start], words.ends[best_match.end - 1]
                )
                leaks.append((self._item_ids[item], best_match.edits, *span))
        return leaks

    def _span(self, item: int) -> slice:
        return slice(self._starts[item], self._starts[item] + self._lengths[item])

    def _index_pieces(self, words: np.ndarray) -> None:
        @cache
        def get_window_stats(width: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the hash of the window at each word and its frequency across all items."""
            hashes = window_hashes(words, width)
            _, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            return hashes, counts[inverse]

        self._widths, hashes, postings = set(), [], []
        for item, max_edits in enumerate(self._budgets.tolist()):
            span = self._span(item)
            width, offsets = _select_rare_pieces(
                lambda width: get_window_stats(width)[1], span, max_edits + 1
            )
            self._widths.add(width)
            hashes += get_window_stats(width)[0][span][offsets].tolist()
            postings += [(item, offset) for offset in offsets]
        hashes = np.array(hashes, dtype=np.uint64)
        unique_hashes, self._sharers = np.unique(hashes, return_counts=True)
        self._pieces = HashIndex(unique_hashes)
        self._first_sources = np.cumsum(self._sharers) - self._sharers
        self._sources = np.array(postings, dtype=np.int32)[np.argsort(hashes)]

    def _anchors(self, words: np.ndarray) -> dict[int, set[int]]:
        """Map each candidate item to the start positions its hits imply, assuming no edits."""
        hits_by_span = defaultdict(lambda: defaultdict(list))
        for width in self._widths:
            positions, pieces = self._pieces.find(window_hashes(words, width))
            for position, piece in zip(
                positions.tolist(), pieces.tolist(), strict=True
            ):
                hits_by_span[position - position % _SPAN_WORDS][piece].append(position)

        anchors = defaultdict(set)
        for span_start, hits in hits_by_span.items():
            pieces = np.array(list(hits))
            postings = self._sources[
                concat_ranges(self._first_sources[pieces], self._sharers[pieces])
            ]
            is_candidate = self._have_enough_words(postings[:, 0], words, span_start)
            pieces = np.repeat(pieces, self._sharers[pieces])[is_candidate].tolist()
            for piece, (item, offset) in zip(
                pieces, postings[is_candidate].tolist(), strict=True
            ):
                anchors[item].update(position - offset for position in hits[piece])
        return anchors

    def _have_enough_words(
        self, items: np.ndarray, words: np.ndarray, span_start: int
    ) -> np.ndarray:
        """Return a mask of the items that could match a passage overlapping the span.

        Each item word missing from the surrounding window costs at least one edit.
        """
        items, inverse = np.unique(items, return_inverse=True)
        lengths = self._lengths[items]
        max_edits = self._budgets[items]
        margin = (lengths + max_edits).max()
        nearby_words = words[
            max(span_start - margin, 0) : span_start + _SPAN_WORDS + margin
        ]
        is_vocab_missing = np.ones(len(self._vocabulary), dtype=bool)
        is_vocab_missing[self._known_words.find(nearby_words)[1]] = False
        is_word_missing = is_vocab_missing.take(
            self._numbers.take(concat_ranges(self._starts[items], lengths))
        )
        min_edits = np.add.reduceat(
            is_word_missing, np.cumsum(lengths) - lengths, dtype=np.int32
        )
        return (min_edits <= max_edits)[inverse]


def _select_rare_pieces(
    get_frequencies: Callable[[int], np.ndarray], item_span: slice, num_pieces: int
) -> tuple[int, list[int]]:
    """Return the width and offsets of ``num_pieces`` disjoint pieces, preferring rare, then wide."""
    max_width = min((item_span.stop - item_span.start) // num_pieces, _MAX_PIECE_WORDS)
    max_frequency = _RARE_PIECE_MAX_FREQUENCY
    while True:
        # Avoid single-word pieces: a word that is rare among the items may be common in a corpus.
        for width in range(max_width, min(max_width, 2) - 1, -1):
            is_rare = (
                get_frequencies(width)[item_span.start : item_span.stop - width + 1]
                <= max_frequency
            )
            offsets = []
            for offset in np.flatnonzero(is_rare).tolist():
                if not offsets or offset >= offsets[-1] + width:
                    offsets.append(offset)
            if len(offsets) >= num_pieces:
                return width, offsets[-num_pieces:]
        max_frequency *= _RARE_PIECE_MAX_FREQUENCY


def _verify_candidates(
    pattern: list[int], max_edits: int, words: np.ndarray, anchors: list[int]
) -> Occurrence | None:
    """Return the best match around the sorted anchors, merging overlapping search windows."""
    spans: list[list[int]] = []
    for anchor in anchors:
        start, end = max(anchor - max_edits, 0), anchor + len(pattern) + max_edits
        if spans and start <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    occurrences = (
        Occurrence(match.edits, start + match.start, start + match.end)
        for start, end in spans
        if (
            match := find_closest_occurrence(
                pattern, words[start:end].tolist(), max_edits
            )
        )
    )
    return min(occurrences, default=None)


def find_closest_occurrence(
    pattern: Sequence, sequence: Sequence, max_edits: int
) -> Occurrence | None:
    """Return the range with the fewest edits, or ``None`` if it needs more than ``max_edits``.

    Ties are broken by earliest end, then by shortest length.
    """
    distances_by_end = edit_distances(pattern, sequence)
    edits = min(distances_by_end)
    if edits > max_edits:
        return None
    end = distances_by_end.index(edits)
    # No equally close range ends earlier, so the reverse scan finds one ending exactly at `end`.
    length = edit_distances(pattern[::-1], sequence[:end][::-1]).index(edits)
    return Occurrence(edits, end - length, end)


def edit_distances(pattern: Sequence, sequence: Sequence) -> list[int]:
    """Return, for each end position from 0, the minimum edit distance of a range ending there.

    ``pattern`` must be non-empty. Each column of the dynamic-programming table is encoded as two
    bit vectors: the rows with a vertical delta of +1 (``vp``) and of -1 (``vn``). ``hp`` and ``hn``
    are the horizontal deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_rows_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vp = all_rows_mask
    vn = 0
    distances = [len(pattern)]
    for symbol in sequence:
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distances.append(
            distances[-1] + bool(hp & last_row_mask) - bool(hn & last_row_mask)
        )
        vp = (hn << 1 | ~(diagonal_zero | hp << 1)) & all_rows_mask
        vn = hp << 1 & diagonal_zero & all_rows_mask
    return distances


def _to_original_range(text: str, start: int, end: int) -> tuple[int, int]:
    """Map a range in ``text.casefold()`` back to ``text``, as case folding can expand characters."""
    if len(text.casefold()) == len(text):
        return int(start), int(end)
    folded_ends = np.cumsum(
        np.fromiter(map(len, map(str.casefold, text[:end])), dtype=np.int32)
    )
    first, last = np.searchsorted(folded_ends, [start, end - 1], side="right")
    return int(first), int(last) + 1
