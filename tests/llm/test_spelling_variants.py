from __future__ import annotations

import random
from collections import Counter
from itertools import permutations
from os.path import commonprefix

import pytest

from listinglens.llm import queries, spelling_variants
from listinglens.llm.definitions import SPELLING_GROUPS
from listinglens.llm.spelling_variants import group_variants, word_occurrences
from listinglens.operators import joins
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)


def is_one_edit_apart(first: str, second: str) -> bool:
    prefix_length = len(commonprefix([first, second]))
    a = first[prefix_length:]
    b = second[prefix_length:]
    return first != second and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def brute_force_variant_groups(counts: dict[str, int], min_length: int) -> Counter:
    """Compute the expected spelling variant groups by comparing all pairs of words."""
    word_counts = {
        word: n
        for word, n in counts.items()
        if len(word or "") >= min_length and n >= 2
    }
    neighbors = {
        word: [other for other in word_counts if is_one_edit_apart(word, other)]
        for word in word_counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-word_counts[w], w))
        for word in word_counts
        if neighbors[word]
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if word_counts[neighbor] >= 10 * word_counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return Counter(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            word_counts.get(parents.get(word)),
        )
        for word, n in word_counts.items()
    )


def run_group_variants(spark, counts: dict[str, int], min_length: int = 7) -> Counter:
    counts_df = create_df(spark, counts.items(), "word STRING, n INT")
    occurrences_df = counts_df.selectExpr("word", "explode(sequence(1, n)) AS n")
    return count_rows(
        group_variants(with_clashing_columns(occurrences_df), min_length=min_length)
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_variant_groups_match_brute_force(spark, monkeypatch, configure, is_crowded):
    if is_crowded:
        monkeypatch.setattr(spelling_variants, "MAX_WORDS_PER_CELL", 2)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(5)
    words = ["a", "aaaaaaa", "abcdeé😀"]
    while len(words) < 900:
        word = rng.choice(words)
        position = rng.randrange(len(word) + 1)
        letter = rng.choice(["", *"aaabcdeé😀￿"])
        words.append(word[:position] + letter + word[position + rng.randrange(2) :])
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 20, 30, 200]) for word in [*words, "", None]
    }
    assert run_group_variants(
        spark, counts, min_length=1
    ) == brute_force_variant_groups(counts, min_length=1)


def test_handles_chains_ties_thresholds_and_very_long_words(spark):
    chain = {"abcdefg" + "x" * step: 2 * 10**step for step in range(6)}
    tied = {"tiedword": 2, "tiedwörd": 20, "tiedward": 20}
    below_threshold = {"almostten": 2, "almosttan": 19}
    long_words = {"ab" * 5_000: 20, "ab" * 2_500 + "b" + "ab" * 2_500: 2}
    counts = (
        chain
        | tied
        | below_threshold
        | long_words
        | {"swapped": 50, "swappde": 2, "abcdef": 900}
    )
    result = run_group_variants(spark, counts)
    assert result == brute_force_variant_groups(counts, min_length=7)
    assert ("abcdefg", "abcdefgx", "abcdefgxxxxx", 2, 1, 20) in result
    assert ("tiedword", "tiedward", "tiedward", 2, 2, 20) in result
    assert ("almostten", None, "almostten", 2, 1, None) in result


def test_anagrams_with_common_prefix_are_split_into_bounded_cells(spark):
    anagrams = [
        ("averylongcommonstem" + "".join(suffix), 2)
        for suffix in permutations("abcdefg")
    ]
    words_df = create_df(spark, anagrams, "word STRING, n BIGINT")
    cell_sizes = count_rows(spelling_variants._assign_cells(words_df), "cell").values()
    assert max(cell_sizes) <= spelling_variants.MAX_WORDS_PER_CELL and sum(
        cell_sizes
    ) <= 10 * len(anagrams)
    assert spelling_variants.find_one_edit_pairs(words_df).isEmpty()


def test_tokenization_extracts_letter_runs_and_lowercases_only_ascii(spark):
    docs = create_docs_df(spark, [(1, "ÉCOLE's a×b x1yz Ābc")])
    words = count_rows(word_occurrences(docs, min_length=2), "word")
    assert words == Counter([("École",), ("a×b",), ("yz",), ("bc",)])


def test_extracts_all_words_from_edge_case_rows(spark):
    docs = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    expected = Counter(
        (doc_id, word)
        for doc_id, text in make_edge_case_rows()
        for word in (text or "").split()
        if len(word) >= 7
    )
    assert count_rows(word_occurrences(docs, min_length=7)) == expected


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    lowercase_expr = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    occurrences_sql = f"SELECT unnest(regexp_extract_all({lowercase_expr}, '[a-zÀ-ÿ]+')) AS word FROM documents"
    expected = count_duckdb_rows(
        sample_dir, f"WITH occurrences AS ({occurrences_sql}) FROM ({SPELLING_GROUPS})"
    )
    assert (
        expected and count_rows(queries.spelling_groups(spark, sample_dir)) == expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.spelling_groups(spark, write_tables(tmp_path)).collect() == []
