from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import regex

from listinglens.llm import characters, queries
from listinglens.llm.language_id import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    ngram_hashes,
)
from tests.llm.corpus import (
    SYLLABLES,
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


@pytest.fixture(scope="module")
def filters(spark):
    languages = [*SYLLABLES] * 20
    rows = [
        (100 + n, generate_text(n, 200, language), language)
        for n, language in enumerate(languages)
    ]
    edge_cases = [
        (1, None, "ka"),
        (2, generate_text(2), None),
        (None, generate_text(3), "xx"),
        (4, "123", "yy"),
    ]
    return fit_language_filters(
        with_clashing_columns(create_df(spark, rows + edge_cases, LABELLED_SCHEMA))
    )


def test_filters_match_exact_sets_except_for_false_positives():
    rng = np.random.default_rng(1)
    ngrams = {
        f"l{n}": rng.integers(2**64, size=2_000, dtype=np.uint64) for n in range(11)
    }
    filters = LanguageFilters.of(ngrams, slots_per_ngram=4)
    hits = filters.hits(ngrams["l9"])
    assert hits[9] == 2_000
    assert hits[:9] / 2_000 == pytest.approx(filters.false_positive_rates[:9], abs=0.04)


def count_ngrams(text):
    normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.casefold()} ")
    return Counter(
        normalized[i : i + n] for n in (2, 3, 4) for i in range(len(normalized) - n + 1)
    )


def test_predictions_match_exact_ngram_sets(spark, tmp_path):
    languages = list(SYLLABLES)
    labelled_rows = [
        (n, generate_text(n, 300, languages[n % 3]), languages[n % 3])
        for n in (0, 1, 2, 3, 4, 6)
    ]
    mixed_texts = (
        f"{generate_text(n, 150, languages[n % 3])}, {generate_text(n, n, languages[n % 2])}!"
        for n in range(60)
    )
    rows = [
        *labelled_rows,
        *((n, text, None) for n, text in enumerate(mixed_texts, 100)),
    ]
    counts_by_language = {lang: Counter() for lang in languages}
    for _, text, language in labelled_rows:
        counts_by_language[language] += count_ngrams(text)
    frequencies = [
        {ngram: n / counts.total() for ngram, n in counts.items()}
        for counts in counts_by_language.values()
    ]
    ngram_sets = {
        lang: {
            ngram
            for ngram in lang_freqs
            if lang_freqs[ngram]
            >= 0.2 * max(freqs.get(ngram, 0) for freqs in frequencies)
        }
        for lang, lang_freqs in zip(languages, frequencies)
    }

    predictions_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    )
    for (_, text, _), row in zip(rows, sorted(predictions_df.collect()), strict=True):
        ngram_counts = count_ngrams(text)
        hits = {
            lang: sum(ngram_counts[ngram] for ngram in ngram_sets[lang])
            for lang in languages
        }
        assert row.lang_pred == max(hits, key=hits.get)
        assert row.score == pytest.approx(
            max(hits.values()) / ngram_counts.total(), abs=0.02
        )


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_ngrams_are_independent_of_segment_boundaries(monkeypatch, size):
    text = f"123 ... {generate_text(1, 20, 'sv')} ß{' ' * 60}x"
    expected = np.sort(next(ngram_hashes(text)))
    monkeypatch.setattr(characters, "SEGMENT_CHARS", size)
    assert np.array_equal(np.sort(np.concatenate(list(ngram_hashes(text)))), expected)
    assert len(expected) == count_ngrams(text).total()


def test_scores_correct_for_false_positives_of_saturated_filter():
    text = generate_text(1, 400, "sv")
    sv_hashes = np.unique(next(ngram_hashes(text)))[::2]
    random_hashes = np.random.default_rng(1).integers(
        2**64, size=16_000, dtype=np.uint64
    )
    filters = LanguageFilters.of(
        {"crowded": random_hashes, "sv": sv_hashes}, slots_per_ngram=1
    )
    assert filters.hits(next(ngram_hashes(text))).argmax() == 0
    assert filters.identify(text) == ("sv", pytest.approx(0.5, abs=0.1))


def test_identifies_short_texts_case_insensitively(filters):
    assert sorted(filters.languages) == sorted(SYLLABLES)
    for language in SYLLABLES:
        assert filters.identify(generate_text(999, 3, language).upper())[0] == language


def test_prediction_uses_full_text(filters):
    assert (
        filters.identify(
            f"{generate_text(1, 80_000, 'ka')} {generate_text(2, 90_000, 'el')}"
        )[0]
        == "el"
    )


def test_unknown_language_scores_zero_and_is_rejected(spark, filters):
    row = identify_languages(create_docs_df(spark, [(1, "ж")]), filters).first()
    assert (row.lang_pred, row.score, row.accepted) == (filters.languages[0], 0, False)


def test_handles_edge_case_rows(spark, filters):
    docs_df = with_clashing_columns(
        create_docs_df(spark, [*make_edge_case_rows(), (9, "12 + 3 = 15 \u0301")])
    )
    predictions_df = identify_languages(docs_df, filters).filter("NOT doc_id <=> -7")
    assert count_rows(predictions_df, "lang_pred", "accepted") == {
        ("und", False): 5,
        ("ka", True): 5,
    }
    assert identify_languages(docs_df.limit(0), filters).isEmpty()


def test_empty_training_set_predicts_undetermined_language(spark):
    assert fit_language_filters(create_df(spark, [], LABELLED_SCHEMA)).identify(
        generate_text(1)
    ) == ("und", 0)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = dict(
        count_duckdb_rows(sample_dir, "SELECT doc_id, lang FROM documents").keys()
    )
    rows = queries.document_languages(spark, sample_dir).filter("held_out").collect()
    assert (
        np.mean(
            [row.accepted and row.lang_pred == true_labels[row.doc_id] for row in rows]
        )
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    # Of IDs 0 to 7, only 5 and 7 are held out.
    rows = [(n, generate_text(n), "secret" if n in (5, 7) else "ka") for n in range(8)]
    predictions_df = queries.document_languages(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert count_rows(predictions_df, "held_out", "lang_pred") == {
        (False, "ka"): 6,
        (True, "ka"): 2,
    }
