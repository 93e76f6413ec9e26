from __future__ import annotations

from listinglens.llm.sampling import bounded_sample, sample_labelled_texts
from tests.llm.corpus import count_rows, create_docs_df, create_df

LABELS_SCHEMA = "doc_id BIGINT, mark STRING"


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        count_rows(bounded_sample(spark.range(5_000, numPartitions=n), 50))
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and samples[0].total() == 50


def test_stratified_sample_keeps_all_rows_of_rare_label(spark):
    docs = create_docs_df(spark, [(n, "x") for n in range(1_000)])
    labels = create_df(
        spark, [(n, "rare" if n < 3 else "common") for n in range(1_000)], LABELS_SCHEMA
    )
    sample_df = sample_labelled_texts(docs, labels, "mark", 40, per_label=True)
    assert count_rows(sample_df, "label") == {("rare",): 3, ("common",): 40}


def test_handles_null_duplicate_and_conflicting_labels(spark):
    docs = create_docs_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [
        (1, "x"),
        (1, "x"),
        (1, None),
        (2, "y"),
        (3, "x"),
        (3, "y"),
        (4, None),
        (None, "x"),
    ]
    sample_df = sample_labelled_texts(
        docs, create_df(spark, label_rows, LABELS_SCHEMA), "mark", 10
    )
    assert count_rows(sample_df) == {(1, "x", "a"): 1, (2, "y", ""): 1}
