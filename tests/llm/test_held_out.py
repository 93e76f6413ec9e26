"""Tests for label leakage: no model may train on its held-out fold."""

from __future__ import annotations

import zlib

import pytest

from listinglens.llm import queries
from tests.llm.corpus import count_rows, count_duckdb_rows, write_tables


@pytest.mark.parametrize(
    "query",
    [queries.quality_rule_verdicts, queries.document_grades, queries.toxicity_scores],
)
def test_flipping_held_out_labels_does_not_change_results(
    spark, sample_dir, tmp_path, query
):
    docs, labels = (
        list(count_duckdb_rows(sample_dir, f"FROM {name}"))
        for name in ("documents", "labels")
    )
    flipped_labels = [
        (
            doc_id,
            *(label ^ (zlib.crc32(b"%d" % doc_id) % 4 == 2) for label in doc_labels),
        )
        for doc_id, *doc_labels in labels
    ]
    baseline_result, flipped_result = (
        count_rows(
            query(spark, write_tables(tmp_path / name, documents=docs, labels=rows))
        )
        for name, rows in (("given", labels), ("flipped", flipped_labels))
    )
    assert flipped_labels != labels and flipped_result == baseline_result
