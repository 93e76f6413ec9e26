"""Encode text to token ids with a SentencePiece BPE model, and decode the ids back to text.

The ``sentencepiece`` package is used only to parse the model file. Texts are split into spans at
byte boundaries that no piece can cross, each distinct span is encoded once by
:mod:`~listinglens.llm.backtracking`, and the ids are assembled with Arrow. No shuffle is needed.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.backtracking import Segmenter
from listinglens.llm.columns import named_struct, with_struct_fields
from listinglens.llm.tasks import prepare_workers, iter_batch_slices

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPAN_CACHE_SIZE = 1 << 18
_MAX_REMEMBERED_BYTES = 64
_BLOCK_BYTES = 1 << 22

# The decoder's lookup table stores bytes above 127 as lone surrogates, as "surrogateescape" does.
# Another surrogate marks control ids, which produce no text but separate the adjacent bytes.
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_CONTROL_SENTINEL = "\ud800"


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece BPE model.

    ``pieces`` holds each id's text with plain spaces, or None for byte, control and unknown ids.
    """

    pieces: tuple[str | None, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    unknown_id: int
    unknown_text: str
    adds_leading_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file on this machine, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

        It must be of the lossless kind that language models use: BPE with byte fallback, which
        leaves characters and spaces as they are and has no user-defined pieces.
        """
        # Import lazily: only the process that reads the file needs the protobuf runtime.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        model = ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        piece_cls = model.SentencePiece
        types = [entry.type for entry in model.pieces]
        error_conditions = {
            "is not BPE": trainer.model_type != trainer.BPE,
            "has no byte fallback": not trainer.byte_fallback,
            "rewrites characters": normalizer.precompiled_charsmap
            or model.denormalizer_spec.precompiled_charsmap,
            "drops or moves spaces": normalizer.remove_extra_whitespaces
            or trainer.treat_whitespace_as_suffix
            or not normalizer.escape_whitespaces,
            "has user-defined or unused pieces": {
                piece_cls.USER_DEFINED,
                piece_cls.UNUSED,
            }
            & set(types),
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"The model {path} {' and '.join(errors)}")

        piece_to_id = {
            entry.piece: token_id for token_id, entry in enumerate(model.pieces)
        }
        return cls(
            pieces=tuple(
                (
                    entry.piece.replace(_SPACE_MARK, " ")
                    if entry.type == piece_cls.NORMAL
                    else None
                )
                for entry in model.pieces
            ),
            scores=tuple(entry.score for entry in model.pieces),
            byte_ids=tuple(piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)),
            unknown_id=types.index(piece_cls.UNKNOWN),
            unknown_text=trainer.unk_surface,
            adds_leading_space=normalizer.add_dummy_prefix,
        )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add an ``ids`` column that matches SentencePiece's ``encode`` on the full ``text``.

    No BOS or EOS id is added, so null and empty texts yield an empty array. Ties between merge
    scores go to the leftmost merge. Time and memory are linear in text length, even for very long
    texts. Each row is encoded independently, including duplicates, and empty input yields empty
    output. An existing ``ids`` column is replaced and all other columns are passed through.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("ARRAY<INT>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _get_encoder(broadcast_model.value)
        return pa.concat_arrays(
            [encoder.encode(texts[chunk]) for chunk in iter_batch_slices(texts)]
        )

    return with_struct_fields(docs, named_struct(ids=encode("text")))


def decode_pieces(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``decoded`` column that matches SentencePiece's ``decode`` on ``ids``.

    An empty array decodes to an empty string, and a null array to null. Each invalid UTF-8 byte
    becomes U+FFFD; a null or out-of-range id raises an error. Rows and other columns are handled
    as in :func:`encode_pieces`.
    """
    prepare_workers(rows.sparkSession)
    broadcast_decoder = rows.sparkSession.sparkContext.broadcast(Decoder(model))

    @F.arrow_udf("STRING")
    def decode(sequences: pa.Array) -> pa.Array:
        id_arrays = (sequence.values for sequence in sequences)
        texts = (
            None if ids is None else broadcast_decoder.value.decode(ids.to_numpy())
            for ids in id_arrays
        )
        return pa.array(texts, pa.string(), size=len(sequences))

    return with_struct_fields(rows, named_struct(decoded=decode("ids")))


class Encoder:
    """Batch text encoder with an LRU cache for the token ids of short spans."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._ids = {
            piece: token_id for token_id, piece in enumerate(model.pieces) if piece
        }
        self._segmenter = Segmenter(
            {piece: model.scores[i] for piece, i in self._ids.items()}
        )
        self._remembered = lru_cache(_SPAN_CACHE_SIZE)(self._packed_ids)

        # It is safe to split between two bytes that are never adjacent within a piece or a UTF-8
        # character, because no merge can cross that boundary.
        self._apart = np.ones((256, 256), dtype=bool)
        self._apart[:, 0x80:0xC0] = False
        for piece in map(str.encode, self._ids):
            self._apart[list(piece[:-1]), list(piece[1:])] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        content, text_offsets = self._normalized(texts)
        is_boundary = np.ones(len(content) + 1, dtype=bool)
        for start in range(0, len(content), _BLOCK_BYTES):
            block = np.frombuffer(content, np.uint8)[start : start + _BLOCK_BYTES + 1]
            is_boundary[start + 1 : start + len(block)] = self._apart[
                block[:-1], block[1:]
            ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(content)]
        spans = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of_each(spans.dictionary.to_numpy(zero_copy_only=False)).take(
            spans.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(text_offsets)), ids.values
        )

    def _normalized(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """Return the concatenated normalized texts and their offsets (0, then each text's end)."""
        prefix = " " if self._model.adds_leading_space else ""
        parts = [
            (
                (prefix + _decode_utf8(raw).replace(_SPACE_MARK, " ")).encode()
                if raw
                else b""
            )
            for raw in pc.cast(texts, pa.large_binary()).to_pylist()
        ]
        return b"".join(parts), np.cumsum([0, *map(len, parts)])

    def _ids_of_each(self, spans: np.ndarray) -> pa.ListArray:
        packed = [
            (
                self._remembered(span)
                if len(span) <= _MAX_REMEMBERED_BYTES
                else self._packed_ids(span)
            )
            for span in spans
        ]
        ids = np.frombuffer(b"".join(packed), "<i4")
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def _packed_ids(self, span: bytes) -> bytes:
        ids = []
        for piece in self._segmenter.segment(span.decode()):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._model.byte_ids[byte] for byte in piece.encode()]
        return pack(f"<{len(ids)}i", *ids)


class Decoder:
    """Token id decoder that strips the model's dummy prefix space from the start of a sequence."""

    def __init__(self, model: PieceModel) -> None:
        self._texts = np.array(
            [piece or _CONTROL_SENTINEL for piece in model.pieces], dtype=object
        )
        self._texts[model.unknown_id] = model.unknown_text
        for byte, token_id in enumerate(model.byte_ids):
            self._texts[token_id] = bytes([byte]).decode(errors="surrogateescape")
        self._leads = [
            model.adds_leading_space and (p or "")[:1] == " " for p in model.pieces
        ]

    def decode(self, ids: np.ndarray) -> str:
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= len(self._texts):
            raise ValueError(
                f"The model has the ids from 0 to {len(self._texts) - 1} only"
            )
        texts = self._texts.take(ids).tolist()
        first_idx = next(
            (i for i, text in enumerate(texts) if text != _CONTROL_SENTINEL), None
        )
        if first_idx is not None and self._leads[ids[first_idx]]:
            texts[first_idx] = texts[first_idx][1:]
        parts = "".join(texts).split(_CONTROL_SENTINEL)
        return "".join(
            _decode_utf8(part.encode(errors="surrogateescape")) for part in parts
        )


@lru_cache(maxsize=1)
def _get_encoder(model: PieceModel) -> Encoder:
    """Return the per-process encoder, so that its span cache is reused across tasks."""
    return Encoder(model)


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one U+FFFD per invalid byte, unlike Python's ``errors="replace"``."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
