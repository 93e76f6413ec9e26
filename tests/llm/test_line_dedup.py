from __future__ import annotations

import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from listinglens.llm import line_dedup, queries
from listinglens.llm.line_dedup import remove_repeated_chunks
from listinglens.operators import joins
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
)


def generate_lines(seed, count):
    return [generate_text(1_000 * seed + i, words=8) for i in range(count)]


def brute_force_dedup_lines(rows, min_lines=2):
    """Deduplicate lines in document order, tracking where each ``min_lines`` window first ended."""
    first_end_by_window, texts = {}, {}
    for doc_id, text in sorted(rows):
        lines, duplicate_positions = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(nonblank_indices) - min_lines + 1):
            end = start + min_lines
            window = tuple(lines[i] for i in nonblank_indices[start:end])
            if first_end_by_window.setdefault(window, (doc_id, end)) <= (doc_id, start):
                duplicate_positions.update(range(start, end))
        removed_indices = set()
        for is_duplicate, group in groupby(
            range(len(nonblank_indices)), duplicate_positions.__contains__
        ):
            positions = list(group)
            run = range(
                nonblank_indices[positions[0]], nonblank_indices[positions[-1]] + 1
            )
            if is_duplicate and sum(len(lines[i].encode()) for i in run) >= 50:
                removed_indices.update(run)
        texts[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return texts


def make_doc_with_shared_passages(seed):
    rng = random.Random(seed)
    passages = [
        generate_lines(rng.randrange(6), 20)[rng.randrange(20) :] for _ in range(3)
    ]
    fillers = [
        rng.choices(["", "\r", "é", generate_text(seed)], k=rng.randrange(5))
        for _ in range(3)
    ]
    return "\n".join(
        line for pair in zip(passages, fillers) for part in pair for line in part
    )


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


@pytest.mark.parametrize(("min_lines", "mean"), [(2, 16), (3, 2)])
def test_matches_brute_force(spark, min_lines, mean):
    rows = [(doc_id, make_doc_with_shared_passages(doc_id)) for doc_id in range(60)]
    docs_df = create_docs_df(spark, rows)
    deduped_df = remove_repeated_chunks(
        docs_df, min_lines=min_lines, mean_chunk_lines=mean
    )
    assert (
        collect_texts_by_id(deduped_df)
        == brute_force_dedup_lines(rows, min_lines)
        != dict(rows)
    )
    assert "Python" not in get_executed_plan(deduped_df)


def test_result_is_unaffected_by_hash_collisions_skew_and_shuffle_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(line_dedup, "_hash", lambda content: F.length(content) % 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(line_dedup, "MAX_COPIES_IN_ONE_LANE", 3)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (doc_id, make_doc_with_shared_passages(min(doc_id, 40))) for doc_id in range(60)
    ]
    assert collect_texts_by_id(
        remove_repeated_chunks(create_docs_df(spark, rows))
    ) == brute_force_dedup_lines(rows)


def test_chunk_boundaries_are_independent_of_passage_offset(spark):
    shared_lines = generate_lines(99, 200)
    rows = [
        (
            n,
            "\n".join(
                [*generate_lines(n, n), *shared_lines, *generate_lines(50 + n, 2)]
            ),
        )
        for n in range(5)
    ]
    texts_df = create_docs_df(spark, rows).selectExpr(
        "doc_id AS document", "0 AS offset", "text"
    )
    chunk_counts = count_rows(
        line_dedup._split_into_chunks(texts_df, min_lines=2, mean_lines=8),
        "content",
        "length",
    )
    assert set(chunk_counts.values()) == {5} and 12 < len(chunk_counts) < 50
    assert sum(length - 1 for _, length in chunk_counts) == len(shared_lines) - 1


def test_blank_lines_are_ignored_when_matching(spark):
    a, b, c = (generate_text(seed, words=20) for seed in range(3))
    rows = [
        (1, f"ka\n\n{a}\n\nko\n{b}\n{c}"),
        (2, f"ki\n\n{a}\n\nta"),
        (3, f"to\n{b}\n \n{c}\n"),
    ]
    deduped_df = remove_repeated_chunks(create_docs_df(spark, rows))
    assert collect_texts_by_id(deduped_df) == dict(rows) | {3: "to\n"}


def test_removes_shifted_duplicate_passage_and_keeps_unique_lines(spark):
    shared_lines = generate_lines(99, 60)
    rows = [
        (
            n,
            "\n".join(
                [*generate_lines(n, n), *shared_lines, *generate_lines(50 + n, 2)]
            ),
        )
        for n in range(8)
    ]
    for row in remove_repeated_chunks(create_docs_df(spark, rows)).collect():
        assert row.removed_lines == (60 if row.doc_id else 0)
        assert set(rows[row.doc_id][1].split("\n")) - set(row.text.split("\n")) <= set(
            shared_lines
        )


def test_fully_removes_short_duplicates_regardless_of_surrounding_lines(spark):
    rows, expected = [], {}
    for case_id, (length, num_before, num_after) in enumerate(
        product(range(2, 9), range(4), range(4))
    ):
        shared_lines = generate_lines(2 * case_id, length)
        unique_lines = generate_lines(2 * case_id + 1, 10)
        head = unique_lines[:num_before]
        tail = unique_lines[3 : 3 + num_after]
        original = "\n".join([*unique_lines[6:8], *shared_lines, *unique_lines[8:]])
        rows += [
            (case_id, original),
            (1_000 + case_id, "\n".join([*head, *shared_lines, *tail])),
        ]
        expected[case_id, original, 0, 0] = 1
        expected[1_000 + case_id, "\n".join(head + tail), 1, length] = 1
    deduped_df = remove_repeated_chunks(create_docs_df(spark, rows))
    assert (
        count_rows(deduped_df, "doc_id", "text", "removed_chunks", "removed_lines")
        == expected
    )


def test_duplicates_within_document_keep_first_chunk_intact(spark):
    a, b, c = generate_lines(1, 3)
    rows = [(1, "\n".join([a] * 7)), (2, "\n".join([b, c] * 4))]
    deduped_df = remove_repeated_chunks(create_docs_df(spark, rows))
    assert collect_texts_by_id(deduped_df) == {1: f"{a}\n{a}", 2: f"{b}\n{c}"}


def test_min_size_applies_to_run_of_adjacent_duplicates(spark):
    small = "ka\nko"
    large = "\n".join(generate_lines(1, 2))
    at_threshold = f"{'é' * 12}\n{'é' * 13}"
    below_threshold = f"{'ö' * 12}\n{'ö' * 12}n"
    expected_by_input = {
        f"{small}\n{large}": "",
        f"{large}\n{small}": "",
        f"{small}\nmi\n{large}": f"{small}\nmi",
        f"{at_threshold}\nna": "na",
        f"{below_threshold}\nru": f"{below_threshold}\nru",
    }
    originals = [small, large, at_threshold, below_threshold]
    deduped_df = remove_repeated_chunks(
        create_docs_df(spark, enumerate([*originals, *expected_by_input]))
    )
    assert collect_texts_by_id(deduped_df) == dict(
        enumerate([*originals, *expected_by_input.values()])
    )


def test_edge_case_rows_are_unchanged(spark):
    docs_df = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    deduped_df = remove_repeated_chunks(docs_df)
    assert count_rows(deduped_df, "doc_id", "text", "removals") == count_rows(
        docs_df, "doc_id", "text", "lane"
    )
    assert remove_repeated_chunks(docs_df.limit(0)).isEmpty()


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    text = "\n".join(generate_lines(1, 5_000))
    docs_df = create_docs_df(spark, [(doc_id, text) for doc_id in (None, 3, 3, 4, 4)])
    assert count_rows(
        remove_repeated_chunks(docs_df), "doc_id", "text", "removed_lines"
    ) == {
        (3, text, 0): 2,
        (4, "", 5_000): 2,
        (None, "", 5_000): 1,
    }


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_dedup_lines(
        count_duckdb_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert (
        collect_texts_by_id(queries.texts_without_repeated_chunks(spark, sample_dir))
        == expected
    )
