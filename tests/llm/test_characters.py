from __future__ import annotations

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from listinglens.llm import characters
from listinglens.llm.characters import HashIndex, iter_segments, extract_words
from tests.llm.corpus import generate_text


@settings(deadline=None, derandomize=True, database=None)
@given(st.text("abé1\u0301 ,_\n😀"))
def test_extract_words_matches_regex_and_hashes_by_content(text):
    words = extract_words(text)
    tokens = [text[start:end] for start, end in zip(words.starts, words.ends)]
    assert tokens == regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
    assert (
        len(set(tokens))
        == len(set(words.hashes))
        == len(set(zip(tokens, words.hashes)))
    )


def test_extract_words_splits_cjk_text_per_character():
    assert extract_words("ab漢字cd").ends.tolist() == [2, 3, 4, 6]


@pytest.mark.parametrize("size", [1, 2, 7, 20])
def test_words_are_independent_of_segment_boundaries(monkeypatch, size):
    text = f"{generate_text(1, words=50)}   ab漢字cd {'x' * 100}é!"
    expected = extract_words(text)
    monkeypatch.setattr(characters, "SEGMENT_CHARS", size)
    assert (
        "".join(iter_segments(text)) == text
        and max(map(len, iter_segments(text))) == size
    )
    assert all(map(np.array_equal, extract_words(text), expected))


def test_hash_index_finds_only_indexed_keys():
    hashes = np.array([9, 5 + 2**40, 5, 2**64 - 1], dtype=np.uint64)
    match_positions, key_indices = HashIndex(np.array([5, 9, 9], dtype=np.uint64)).find(
        hashes
    )
    assert (match_positions.tolist(), key_indices.tolist()) == ([0, 2], [1, 0])
    assert len(HashIndex(hashes[:0]).find(hashes)[0]) == 0
