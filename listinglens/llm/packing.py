"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it is longer than a sequence. Pieces are hash-partitioned into groups
of a few thousand, enough for first-fit decreasing to leave well under one percent padding, and
each group is packed independently. Texts are tokenized once and their token ids shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens.llm.encoding import ID_TYPE, encoder, broadcast_tokenizer
from listinglens.sources.workspace import get_shuffle_partitions

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)
_SEQUENCES_PER_GROUP = 1 << 32


class TournamentTree:
    """A growable set of bins with logarithmic-time first-fit lookup.

    Each leaf holds a bin's remaining capacity, and each internal node the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._build([capacity])

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and the item's offset."""
        if not 0 < size <= self._capacity:
            raise ValueError(
                f"An item of size {size} does not go into bins of {self._capacity}"
            )
        if self._room[1] < size:
            self._build(self._room[self._bins :] + [self._capacity] * self._bins)
        remaining, leaf = self._room, 1
        while leaf < self._bins:
            leaf = 2 * leaf if remaining[2 * leaf] >= size else 2 * leaf + 1
        offset = self._capacity - remaining[leaf]
        remaining[leaf] -= size
        node = leaf
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return leaf - self._bins, offset

    def _build(self, leaves: list[int]) -> None:
        self._bins = len(leaves)
        self._room = [0] * self._bins + leaves
        for node in reversed(range(1, self._bins)):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 4096,
    end_id: int = 2,
    docs_per_group: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns ``doc_id, start, length, doc_tokens, ids, sequence_id, offset`` for each piece. A
    document consists of its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` of those tokens from ``start`` and is placed at ``offset`` in its sequence.
    Sequences have no gaps and at most ``capacity`` tokens; sequence ids are not consecutive.

    A null or empty text encodes to just ``end_id``. Every row is packed, even with a null or
    duplicate id, and other columns are ignored. Pieces of equal length are ordered by hash, so the
    result is deterministic for a given input and seed. Empty input gives empty output.
    """
    if capacity < 1 or docs_per_group < 1:
        raise ValueError("capacity and docs_per_group must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    num_groups = max(ceil(texts.count() / docs_per_group), 1)
    pieces = _encode_and_split(texts, tokenizer_path, capacity, end_id)
    hashed = pieces.withColumn("lot", F.xxhash64(*pieces.columns, F.lit(seed)))
    grouped = hashed.withColumn("group", F.pmod("lot", F.lit(num_groups)).cast("int"))
    partitioned = grouped.repartitionById(
        min(num_groups, get_shuffle_partitions(docs.sparkSession)), "group"
    )
    longest_first = partitioned.sortWithinPartitions(
        "group", F.desc("length"), "lot"
    ).drop("lot")

    # Each group is streamed: its tree stores only the remaining capacity per sequence, not the ids.
    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        bins = TournamentTree(capacity)
        for batch in batches:
            lengths = batch["length"].tolist()
            sequence_ids = []
            offsets = []
            for group, length in zip(batch["group"].tolist(), lengths, strict=True):
                if group != current_group:
                    current_group = group
                    bins = TournamentTree(capacity)
                bin_index, offset = bins.place(length)
                sequence_ids.append(group * _SEQUENCES_PER_GROUP + bin_index)
                offsets.append(offset)
            ids = map(_upcast_ids, batch["ids"].tolist(), lengths)
            yield (
                batch.drop_columns(["ids", "group"])
                .append_column("ids", pa.array(ids, pa.binary()))
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return longest_first.mapInArrow(
        assign_sequences, f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT"
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack` into ``sequence_id, length, doc_ids, offsets, ids``.

    ``ids`` is padded to ``capacity`` unless ``length`` is a power of two, since such a sequence can
    be used as is in a batch of shorter sequences. ``offsets`` holds the start of each piece.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded_length = F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, dtype=ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _encode_and_split(
    texts: DataFrame, tokenizer_path: str | None, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``doc_id, text`` and split each document into full pieces plus any remainder.

    Token ids are downcast with :func:`_downcast_ids` to reduce the shuffle size.
    """
    tokenizer_broadcast = broadcast_tokenizer(texts.sparkSession, tokenizer_path)
    end_bytes = np.array(end_id, dtype=ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    piece_type = pa.struct([*int_fields, ("ids", pa.binary())])

    def split_document(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        num_tokens = len(ids) // id_size
        for start in range(0, num_tokens, capacity):
            piece = ids[start * id_size : (start + capacity) * id_size]
            yield doc_id, start, len(piece) // id_size, num_tokens, _downcast_ids(piece)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch.column(0).tolist())
            for chunk in encoder(tokenizer_broadcast.value).encode(batch.column(1)):
                pieces = [
                    p
                    for ids in chunk.tolist()
                    for p in split_document(next(doc_ids), ids + end_bytes)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    return texts.mapInArrow(encode_batches, _PIECE_SCHEMA)


def _downcast_ids(ids: bytes) -> bytes:
    """Downcast token ids to 16 bits if they all fit."""
    id_array = np.frombuffer(ids, ID_TYPE)
    return id_array.astype("<u2").tobytes() if id_array.max() < 1 << 16 else ids


def _upcast_ids(ids: bytes, length: int) -> bytes:
    return np.frombuffer(ids, f"<u{len(ids) // length}").astype(ID_TYPE).tobytes()
