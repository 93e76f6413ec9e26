from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from listinglens.llm import queries, source_divergence
from listinglens.llm.definitions import SOURCE_DIVERGENCES
from listinglens.llm.source_divergence import audit_sources
from listinglens.operators import joins
from tests.llm.corpus import (
    count_rows,
    create_df,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)
from tests.metrics import measuring

SCHEMA = "text STRING, lang STRING, source STRING"


def brute_force_divergence(rows, top_terms=200) -> Counter:
    """Compare all source pairs per language on every term, using arbitrary-precision integers."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    result = Counter()
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]
        overall = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares.items():
            pairs = [
                (-sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary), peer.encode())
                for peer, q in shares.items()
                if peer != source
            ]
            overrepresented = (
                t
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > overall[t]
            )
            terms = sorted(
                (-((p[t] - overall[t]) ** 2 // overall[t]), t) for t in overrepresented
            )
            for part, items in (("pair", sorted(pairs)), ("term", terms[:top_terms])):
                for rank, (value, item) in enumerate(items, 1):
                    result[lang, source, part, item.decode(), -value, rank] += 1
    return result


def compute_smoothed_shares(
    counts: Counter, vocabulary: list[bytes]
) -> dict[bytes, int]:
    total = sum(counts[term] + 1 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}


def corpus() -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * 5 + ["a", "b", "c", "Z", "é", "😀", "￿", "", None]
    langs = ["ka", "ka", "el", None, ""]
    rows = [
        (generate_text(n, rng.randrange(60)), rng.choice(langs), rng.choice(sources))
        for n in range(200)
    ]
    return [
        *rows,
        *[("ÄB äb Ab_aB 漢字😀 ￿ x y x1y", "ka", "a")] * 3,
        *[("same same terms", "tied", source) for source in ("😀", "￿", "b")],
        ("other same", "tied", "a"),
        (generate_text(1, words=50_000), "ka", "long"),
        (None, "ka", "without text"),
        ("", "ka", "empty"),
        ("rare", "no vocabulary", "a"),
        ("123", "no vocabulary", "b"),
        *[("one source", "alone", "a")] * 3,
    ]


@pytest.mark.parametrize("in_small_tiles", [False, True])
def test_audit_sources_matches_brute_force(
    spark, monkeypatch, configure, in_small_tiles
):
    if in_small_tiles:
        monkeypatch.setattr(source_divergence, "GROUPS_PER_BLOCK", 2)
        monkeypatch.setattr(source_divergence, "POSTINGS_PER_TILE", 40)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = with_clashing_columns(create_df(spark, corpus(), SCHEMA)).withColumn(
        "term", F.lit(1)
    )
    assert count_rows(audit_sources(docs, top_terms=7)) == brute_force_divergence(
        corpus(), top_terms=7
    )


def test_posting_pairs_are_not_shuffled(spark):
    text = " ".join(set(generate_text(1, words=3_000).split()))
    num_sources = 60
    docs = create_df(spark, [(text, "ka", str(i)) for i in range(num_sources)], SCHEMA)
    with measuring(spark) as metrics:
        value_counts = count_rows(audit_sources(docs), "part", "value")
    assert value_counts == {("pair", 0): num_sources * (num_sources - 1)}
    assert metrics.rows_shuffled < 4 * num_sources * len(text.split())


def test_scaled_proportion_avoids_long_overflow(spark):
    count = 3 * 10**12 + 1
    total = 10**13 + 7
    vocab_size = 10**8
    counts_df = create_df(
        spark, [(count, total, vocab_size)], "count LONG, total LONG, vocabulary LONG"
    )
    [[share]] = counts_df.select(
        source_divergence._scaled_proportion("count", "total")
    ).collect()
    assert share == 1 + 10**9 * (count + 1) // (total + vocab_size)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.source_divergences(spark, sample_dir)
    assert result_df.dtypes[4:] == [("value", "bigint"), ("rank", "int")]
    assert count_rows(result_df) == count_duckdb_rows(sample_dir, SOURCE_DIVERGENCES)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.source_divergences(spark, write_tables(tmp_path)).collect() == []
