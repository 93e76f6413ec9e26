from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from listinglens.llm import queries, sentence_pieces
from listinglens.llm.backtracking import Segmenter
from listinglens.llm.sentence_pieces import (
    Decoder,
    Encoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel.load(MODEL_PATH)
ENCODER, DECODER = Encoder(MODEL), Decoder(MODEL)
FRAGMENTS = [
    *"ab e.=-*\n\r\t▁é漢😀\x00�01",
    "the",
    "ing",
    "tion",
    "    ",
    "<s>",
    "<0x41>",
    "𐍈",
]

hypothesis_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=400
)


def encode_to_ids(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_pylist()


def write_edited_model(output_dir: Path, edit_fn) -> str:
    model = ModelProto.FromString(Path(MODEL_PATH).read_bytes())
    edit_fn(model)
    (output_dir / "edited.model").write_bytes(model.SerializeToString())
    return str(output_dir / "edited.model")


@hypothesis_settings
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text())
)
def test_batch_encoding_matches_sentencepiece(texts):
    assert encode_to_ids(ENCODER, texts) == [
        REFERENCE_PROCESSOR.encode(text) for text in texts
    ]


def test_encoding_matches_sentencepiece_for_all_pieces_and_long_runs_with_tied_scores(
    monkeypatch,
):
    monkeypatch.setattr(sentence_pieces, "_BLOCK_BYTES", 1_000)
    runs = [
        char * length + suffix
        for char in " =-a"
        for length in range(70)
        for suffix in ("", "x")
    ]
    texts = [*filter(None, MODEL.pieces), *runs, " " * 100_001, "ab" * 100_000]
    assert encode_to_ids(ENCODER, texts) == REFERENCE_PROCESSOR.encode(texts)


def test_encoding_matches_sentencepiece_for_invalid_utf8():
    # Synthetic, deliberately malformed UTF-8.
    invalid_utf8 = [b"a\xe2\x96 b", b"\xff\xfe", b"\xed\xa0\x80", b"\xf0\x9f\x98"]
    assert ENCODER.encode(pa.array(invalid_utf8)).to_pylist() == list(
        map(REFERENCE_PROCESSOR.encode, invalid_utf8)
    )


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_sentencepiece_with_tied_scores_and_unreachable_pieces(
    tmp_path, seed
):
    rng = random.Random(seed)
    multichar_pieces = [
        "".join(chars) for size in (2, 3, 4) for chars in product("ab▁é", repeat=size)
    ]

    def set_random_vocabulary(model):
        del model.pieces[259:]
        model.normalizer_spec.add_dummy_prefix = bool(seed % 2)
        for piece in ["a", "b", "▁", *rng.sample(multichar_pieces, 30 * seed)]:
            model.pieces.add(piece=piece, score=-rng.randrange(12))

    path = write_edited_model(tmp_path, set_random_vocabulary)
    model = PieceModel.load(path)
    reference_processor = SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices("aab é", k=rng.randrange(60))) for _ in range(300)]
    sequences = encode_to_ids(Encoder(model), texts)
    assert sequences == reference_processor.encode(texts)
    decoder = Decoder(model)
    assert [decoder.decode(np.array(ids, dtype=int)) for ids in sequences] == texts


def test_segmenter_backtracks_when_longest_match_has_no_valid_continuation():
    segmenter = Segmenter({"cd": 3, "ab": 2, "abc": 1})
    assert (
        segmenter.segment("abcabcd")
        == segmenter.merge("abcabcd")
        == ["abc", "ab", "cd"]
    )


@hypothesis_settings
@given(
    st.lists(st.integers(0, 300) | st.sampled_from([1, 35, 229, 153, 132, 259, 28705]))
)
def test_decoding_matches_sentencepiece(ids):
    assert DECODER.decode(np.array(ids, dtype=np.int32)) == REFERENCE_PROCESSOR.decode(
        ids
    )


@pytest.mark.parametrize("unknown", [-1, 32_000])
def test_rejects_out_of_range_token_id(unknown):
    with pytest.raises(ValueError, match="31999"):
        DECODER.decode(np.array([5, unknown]))


def test_rejects_unsupported_model(tmp_path):
    def convert_to_unigram(model):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        model.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="is not BPE and drops or moves spaces"):
        PieceModel.load(write_edited_model(tmp_path, convert_to_unigram))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    docs = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    result_df = decode_pieces(encode_pieces(docs, MODEL), MODEL)
    rows = result_df.select("doc_id", "text", "ids", "decoded", "fields").collect()
    assert Counter(row[:2] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        assert row[2:] == (
            REFERENCE_PROCESSOR.encode(row.text or ""),
            row.text or "",
            "extra",
        )
    assert (
        "Exchange" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("encode(") == 1
    )


def test_null_ids_decode_to_null(spark):
    ids_df = create_df(spark, [(None,), ([],), ([1, 264, 2],)], "ids ARRAY<BIGINT>")
    assert count_rows(decode_pieces(ids_df, MODEL), "decoded") == Counter(
        [(None,), ("",), ("a",)]
    )


def test_sample_corpus_digests_match_sentencepiece(spark, sample_dir, tmp_path):
    def compute_expected_row(doc_id, text):
        ids = REFERENCE_PROCESSOR.encode(text or "")
        hash_inputs = ",".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids)
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = count_duckdb_rows(sample_dir, "SELECT doc_id, text FROM documents")
    assert count_rows(queries.piece_round_trips(spark, sample_dir)) == {
        compute_expected_row(*d): 1 for d in docs
    }
    assert queries.piece_round_trips(spark, write_tables(tmp_path)).collect() == []
