from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listinglens.llm import queries
from listinglens.llm.encoding import ID_TYPE, default_tokenizer_path
from listinglens.llm.packing import TournamentTree, assemble_sequences, pack
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
)


def pack_first_fit(sizes, capacity):
    """Yield each item's bin index and offset using a linear-scan first-fit search."""
    bin_loads = [0] * len(sizes)
    for size in sizes:
        bin_index = next(
            bin_index
            for bin_index, load in enumerate(bin_loads)
            if load + size <= capacity
        )
        yield bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += size


def compute_expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces[doc_id, start, len(piece), len(ids), piece.tobytes()] += 1
    return pieces


def get_validated_sequence_lengths(pieces):
    """Yield the length of each sequence after asserting that it has no gaps or overlaps."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        yield sum(lengths)


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 10)))
def test_tournament_tree_matches_linear_first_fit(sizes):
    assert list(map(TournamentTree(10).place, sizes)) == list(pack_first_fit(sizes, 10))


def test_rejects_item_larger_than_bin_capacity():
    with pytest.raises(ValueError, match="does not go into"):
        TournamentTree(10).place(11)


def test_single_group_uses_first_fit_decreasing(spark):
    docs = create_docs_df(
        spark, [(n, generate_text(n, words=n % 23)) for n in range(200)]
    )
    pieces = pack(docs, capacity=64).collect()
    lengths = sorted((piece.length for piece in pieces), reverse=True)
    placements = Counter(
        (piece.length, (piece.sequence_id, piece.offset)) for piece in pieces
    )
    assert placements == Counter(zip(lengths, pack_first_fit(lengths, 64)))


def test_packing_edge_case_rows_is_lossless_and_independent_of_partitioning(spark):
    docs = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    packed_df = pack(docs, capacity=100, docs_per_group=3)
    columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    assert get_executed_plan(packed_df).count("Exchange") == 1
    assert count_rows(packed_df, *columns) == compute_expected_pieces(
        make_edge_case_rows(), 100
    )
    assert max(get_validated_sequence_lengths(packed_df.collect())) == 100
    assert count_rows(packed_df) == count_rows(
        pack(docs.repartition(3), capacity=100, docs_per_group=3)
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs = create_docs_df(
        spark, [(1, "a a a a a a"), (2, "b b b"), (3, None), (4, None)]
    )
    sequences = assemble_sequences(
        pack(docs, capacity=10), capacity=10, pad_id=7
    ).collect()
    first, second = sorted(sequences)
    ids = np.frombuffer(first.ids, ID_TYPE).tolist()
    assert ids == [ids[0]] * 6 + [2, 2, 2, 7]
    assert (first.length, first.offsets, sorted(first.doc_ids)) == (
        9,
        [0, 7, 8],
        [1, 3, 4],
    )
    assert (second.doc_ids, len(second.ids)) == ([2], 4 * ID_TYPE.itemsize)


def test_sample_corpus_is_packed_with_little_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    expected = compute_expected_pieces(
        count_duckdb_rows(sample_dir, "SELECT doc_id, text FROM documents"), 4096
    )
    actual = sorted(
        (p.doc_id, p.start, p.length, p.doc_tokens, p.ids_crc32) for p in pieces
    )
    assert actual == sorted((*piece[:4], zlib.crc32(piece[4])) for piece in expected)
    lengths = list(get_validated_sequence_lengths(pieces))
    assert max(lengths) == 4096 and np.mean(lengths) > 0.99 * 4096


def test_empty_input_returns_no_pieces(spark):
    assert pack(create_docs_df(spark, [])).isEmpty()


def test_shuffle_preserves_token_ids_wider_than_16_bits(spark):
    [piece] = pack(create_docs_df(spark, [(1, "a")]), end_id=70_000).collect()
    assert np.frombuffer(piece.ids, ID_TYPE).tolist()[1:] == [70_000]
