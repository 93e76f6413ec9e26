from __future__ import annotations

import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listinglens.llm import encoding, queries, tasks
from listinglens.llm.encoding import ID_TYPE, Encoder
from listinglens.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_losses,
)
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0\u2003\u0301'ΣİA1.",
    "'s",
    "<|endoftext|>",
    "word",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@cache
def tokenizers_for(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Encoder(path.read_text(encoding="utf-8")), Tokenizer.from_file(str(path))


def assert_encoding_matches_reference(name, texts):
    encoder, reference_tokenizer = tokenizers_for(name)
    chunks = encoder.encode(pa.array(texts, pa.string()))
    ids = [
        np.frombuffer(buffer, ID_TYPE).tolist()
        for chunk in chunks
        for buffer in chunk.tolist()
    ]
    assert ids == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | TEXTS, max_size=4))
def test_token_ids_match_reference_tokenizer(name, texts):
    assert tokenizers_for(name)[0].by_word == name.startswith("word")
    assert_encoding_matches_reference(name, texts)


def test_small_chunks_and_full_cache_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 1_000)
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 300)
    assert_encoding_matches_reference(
        "word_bpe_49k.json", [generate_text(n, 30 * n) for n in range(20)]
    )


@pytest.fixture(scope="module")
def measured(spark):
    rows = make_edge_case_rows() + [
        (n, generate_text(n, words=n * n)) for n in range(10, 70)
    ]
    _, reference_tokenizer = tokenizers_for("word_bpe_49k.json")
    lengths = [
        len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        for _, text in rows
    ]
    return length_histogram(
        with_clashing_columns(create_docs_df(spark, rows))
    ), np.array(lengths)


def test_histogram_matches_per_document_lengths(measured):
    histogram_df, lengths = measured
    rows = histogram_df.collect()
    assert {row.length: row.docs for row in rows} == Counter(lengths.tolist())
    for row in rows:
        tail_lengths = lengths[lengths >= row.length]
        assert (row.docs_at_least, row.tokens_at_least) == (
            len(tail_lengths),
            tail_lengths.sum(),
        )
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()
        assert row.quantile == pytest.approx((lengths <= row.length).mean())


def test_quantiles_and_truncation_losses_match_numpy(measured):
    histogram_df, lengths = measured
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, 777, 4096, 10**7]
    assert dict(length_quantiles(histogram_df, quantiles).collect()) == {
        q: np.quantile(lengths, q, method="inverted_cdf") for q in quantiles
    }
    assert set(count_rows(truncation_losses(histogram_df, limits))) == {
        (
            n,
            (lengths > n).sum(),
            (lengths - n).clip(0).sum(),
            np.minimum(lengths, n).sum(),
        )
        for n in limits
    }


def test_sample_histogram_matches_reference_tokenizer(spark, sample_dir):
    texts = [
        text
        for _, text in count_duckdb_rows(
            sample_dir, "SELECT doc_id, text FROM documents"
        )
    ]
    encoded = tokenizers_for("word_bpe_49k.json")[1].encode_batch(
        texts, add_special_tokens=False
    )
    histogram_df = queries.token_length_histogram(spark, sample_dir)
    assert dict(histogram_df.select("length", "docs").collect()) == Counter(
        map(len, encoded)
    )


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(create_docs_df(spark, [])).isEmpty()
