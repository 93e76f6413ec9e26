from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from listinglens.llm import pivot_search, queries, simhash
from listinglens.llm.pivot_search import find_close_pairs, link_fingerprints
from listinglens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    group_near_duplicates,
)
from listinglens.operators import joins
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
)


def reference_fingerprint(text, shingle_size=3):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    hashes = np.array(hashes, dtype=np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def propagate_min_labels(adjacency, labels):
    while (
        (next_labels := np.where(adjacency, labels, np.inf).min(axis=1)) != labels
    ).any():
        labels = next_labels
    return labels


def brute_force_clusters(rows):
    """Return each row's ID, fingerprint and minimum connected ID by comparing all pairs."""
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], dtype=np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3
    ids = np.array([np.inf if doc_id is None else doc_id for doc_id, _ in rows])
    components = [
        None if min_id == np.inf else int(min_id)
        for min_id in propagate_min_labels(adjacency, ids)
    ]
    return list(zip((doc_id for doc_id, _ in rows), fingerprints.tolist(), components))


def make_near_duplicate_chain(count):
    """Yield (doc_id, text) rows where each text differs from the previous one by one word."""
    words = generate_text(1, words=400).split()
    rng = random.Random(1)
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield 1_000 - i, " ".join(words)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("aBÉ \n\x0b\x1c\xa0"), st.integers(1, 4), st.sampled_from([1, 5, 1 << 20])
)
def test_fingerprint_matches_reference_for_any_segment_size(
    text, shingle_size, segment_bytes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_SEGMENT_BYTES", segment_bytes)
        assert fingerprint(shingle_size, text) % 2**64 == reference_fingerprint(
            text, shingle_size
        )


@pytest.fixture(scope="module")
def prints():
    """Return randomly distributed pairs of similar fingerprints plus one dense cluster."""
    rng = random.Random(2)
    centers = [rng.getrandbits(64) for _ in range(300)] * 2 + [2**63 + 12345] * 600
    bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in centers)
    fingerprints = {
        center ^ sum(1 << bit for bit in bits)
        for center, bits in zip(centers, bit_flips)
    }
    return np.array(sorted(fingerprints), dtype=np.uint64)


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_pivot_pruning_keeps_all_close_pairs(prints, max_distance):
    cells = np.arange(len(prints)) % 2
    pivots = np.random.default_rng(1).integers(2**64, size=32, dtype=np.uint64)
    actual_pairs = np.hstack(
        list(find_close_pairs(cells, prints, pivots, max_distance))
    ).T
    is_close = (np.bitwise_count(prints[:, None] ^ prints) <= max_distance) & (
        cells[:, None] == cells
    )
    assert (
        sorted(np.sort(actual_pairs).tolist())
        == np.argwhere(np.triu(is_close, 1)).tolist()
    )


@pytest.mark.parametrize(
    ("max_distance", "max_cell_size"), [(3, 2048), (3, 60), (1, 20), (0, 1)]
)
def test_cell_size_limit_preserves_connected_components(
    spark, configure, prints, max_distance, max_cell_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    index_by_fingerprint = {
        value: index for index, value in enumerate(prints.view(np.int64).tolist())
    }
    fingerprints_df = create_df(spark, zip(index_by_fingerprint), "fingerprint BIGINT")
    adjacency = np.eye(len(prints), dtype=bool)
    for edge in link_fingerprints(
        fingerprints_df, max_distance, max_cell_size=max_cell_size
    ).collect():
        adjacency[
            index_by_fingerprint[edge.source], index_by_fingerprint[edge.target]
        ] = True

    is_close = np.bitwise_count(prints[:, None] ^ prints) <= max_distance
    labels = np.arange(len(prints))
    assert np.array_equal(
        propagate_min_labels(adjacency | adjacency.T, labels),
        propagate_min_labels(is_close, labels),
    )
    cells_df = pivot_search._partition_into_cells(
        fingerprints_df, max_distance, max_cell_size
    )
    assert max(count_rows(cells_df, "free", "fixed").values()) <= max_cell_size


def test_clusters_match_brute_force_for_edge_cases_and_near_duplicate_chains(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 3)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicate_chain(60),
        *((n, generate_text(77)) for n in range(100, 140)),
    ]
    clustered_rows = group_near_duplicates(
        with_clashing_columns(create_docs_df(spark, rows))
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    )
    assert actual == Counter(brute_force_clusters(rows))
    _, fingerprints, components = map(set, zip(*actual))
    assert len(components) + 20 < len(fingerprints)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *make_edge_case_rows(),
        (6, generate_text(5).upper()),
        (None, generate_text(5)),
        (None, generate_text(4)),
    ]
    docs = with_clashing_columns(create_docs_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert count_rows(deduped_df, "doc_id") == {
        (1,): 1,
        (None,): 1,
        (5,): 2,
        (-7,): 1,
        (8,): 1,
    }
    assert count_rows(deduped_df) <= count_rows(docs)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).isEmpty()
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        list(count_duckdb_rows(sample_dir, "SELECT doc_id, text FROM documents"))
    )
    clusters_df = queries.near_copy_groups(spark, sample_dir).drop("component_size")
    assert set(count_rows(clusters_df)) == {
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    }
