from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from listinglens.llm import lookups
from listinglens.llm.identity import get_original_texts
from listinglens.llm.lookups import with_lookup
from listinglens.operators import joins
from tests.llm.corpus import count_rows, create_docs_df, with_clashing_columns
from tests.metrics import measuring


@pytest.mark.parametrize(
    ("step", "blocks", "most_shuffled"), [(20, 99, 11_000), (2, 1, 150_000)]
)
def test_large_lookup_limits_shuffle_and_preserves_all_rows(
    spark, monkeypatch, configure, step, blocks, most_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "MAX_FILTER_BLOCKS", blocks)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(0, 100_000, step).selectExpr("id", "-id")
    joined_df = with_lookup(
        with_clashing_columns(spark.range(100_000)), F.col("id"), lookup_df, "found"
    )
    with measuring(spark) as metrics:
        result = count_rows(joined_df, "id", "found")
    assert result == {(n, None if n % step else -n): 1 for n in range(100_000)}
    assert metrics.rows_shuffled <= most_shuffled


def test_returns_original_text_only_for_docs_with_removed_lines(spark):
    originals = [
        *((doc_id, "a\nb\nc") for doc_id in (1, 1, 2, 3, 4, None)),
        (4, "a\nd"),
        (5, None),
    ]
    docs = [
        (1, "a\nc"),
        (1, "a\nc"),
        (2, "a\nb\nc"),
        (3, "a\nx"),
        (4, "a"),
        (None, "a"),
        (5, ""),
    ]
    matched_df = get_original_texts(
        *(
            with_clashing_columns(create_docs_df(spark, rows))
            for rows in (docs, originals)
        )
    )
    assert set(count_rows(matched_df, "doc_id", "text")) == {(1, "a\nb\nc")}
