from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from listinglens.catalog import get_module_jobs
from listinglens.llm import queries
from listinglens.llm.tables import SCHEMAS
from tests.llm.corpus import (
    count_rows,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    write_tables,
)


def document(doc_id, text, lang="ka"):
    return doc_id, text, lang, "made up", text and len(text) or 0


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, out_dir):
    passage = "\n".join(generate_text(500 + line, words=9) for line in range(30))
    long_text = generate_text(600, words=3_000)
    benchmark_text = generate_text(700, words=30)
    noise = "".join(random.Random(1).choices("qwxzjvp ", k=500))
    rows = [document(n, generate_text(n)) for n in range(20)] + [
        document(20, None),
        document(21, noise, lang=None),
        document(22, passage),
        document(23, passage),
        document(24, f"{generate_text(24)}\n{passage}"),
        document(25, long_text),
        document(26, f"{long_text} kako"),
        document(27, f"{generate_text(27)} {benchmark_text.replace(' ', ' mimi ', 2)}"),
    ]
    data_dir = write_tables(
        tmp_path / "data", documents=rows, benchmark=[(1, benchmark_text)]
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, out_dir)

    remaining_ids = set(range(28))
    dropped_by_stage = {}
    for name, _ in corpus_pipeline.STAGES:
        stage_df = spark.read.parquet(f"{out_dir}/corpus/{name}")
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in stage_df.collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert list(dropped_by_stage.values()) == [{20, 21}, {23}, {26}, {27}, set()]
    assert {row.doc_id for row in pieces_df.collect()} == remaining_ids

    trimmed = (
        spark.read.parquet(f"{out_dir}/corpus/decontamination")
        .filter("doc_id = 24")
        .first()
    )
    assert (
        trimmed.text.startswith(generate_text(24))
        and trimmed.n_chars == len(trimmed.text) < 1_000
    )


@pytest.mark.parametrize(
    ("name", "rows_kept"),
    [
        ("language_id", 6),
        ("line_dedup", 10),
        ("simhash_near_dedup", 6),
        ("decontamination", 10),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, tmp_path, name, rows_kept
):
    rows = [
        (doc_id, text, "xx" if doc_id == -7 else "ka")
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_clashing_columns(create_df(spark, rows, SCHEMAS["documents"]))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, write_tables(tmp_path))
    assert result_df.dtypes == docs.dtypes
    assert (rows := count_rows(result_df)) <= count_rows(
        docs
    ) and rows.total() == rows_kept


def test_packing_stage_includes_all_edge_case_rows(spark):
    docs = with_clashing_columns(
        create_df(spark, make_edge_case_rows(), SCHEMAS["documents"])
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_line_dedup_does_not_mask_contamination_or_near_duplicates(
    spark, tmp_path, out_dir
):
    question = generate_text(1, words=15)
    answers = "\n".join(generate_text(n, words=9) for n in (2, 3, 4))
    article = "\n".join(generate_text(100 + line, words=60) for line in range(50))
    rows = [
        document(0, f"{generate_text(10)}\n{answers}"),
        document(1, f"{generate_text(11)}\n{question}\n{answers}\n{generate_text(12)}"),
        document(2, article),
        document(3, f"{article} kako"),
        document(4, f"{generate_text(14, words=900)}\n{article[:9_000]}"),
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, benchmark=[(1, f"{question}\n{answers}")]
    )
    packed_ids = {
        piece.doc_id
        for piece in corpus_pipeline.run(spark, data_dir, out_dir).collect()
    }
    line_dedup_rows = count_rows(spark.read.parquet(f"{out_dir}/corpus/line_dedup"))
    assert {row[0] for row in line_dedup_rows if row not in rows} == {1, 3, 4}
    assert packed_ids == {0, 2, 4}


def test_line_dedup_drops_fully_duplicated_documents(spark):
    short_texts = [
        "\n".join(generate_text(100 * n + line, words=2) for line in range(12))
        for n in range(10)
    ]
    long_text = f"{generate_text(1)}\n{generate_text(2)}"
    greeting = "ka\nko"
    originals = [
        long_text,
        greeting,
        *(f"{generate_text(50 + n)}\n{text}" for n, text in enumerate(short_texts)),
    ]
    duplicates = [*originals[2:], f"{long_text}\n{greeting}"]
    rows = [document(n, text) for n, text in enumerate(originals + duplicates)]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, create_df(spark, rows, SCHEMAS["documents"]), ""
    )
    assert count_rows(deduped_df) == dict.fromkeys(rows[: len(originals)], 1)


def test_language_filter_keeps_unlabelled_corpus(spark, tmp_path):
    docs = create_df(
        spark, [document(1, generate_text(1), lang=None)], SCHEMAS["documents"]
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 1


@pytest.mark.parametrize(
    "job", [*get_module_jobs(queries).values(), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
