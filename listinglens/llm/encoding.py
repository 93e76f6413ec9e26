"""Encode texts as token ids using a ``tokenizers`` file.

Ids are stored as binary values of little-endian unsigned 32-bit integers. Spark transfers these far
more cheaply than arrays, and a training job can read them with ``numpy.frombuffer``.
"""

from __future__ import annotations

import os
import string
from collections.abc import Buffer, Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from listinglens.llm.tasks import prepare_workers, iter_batch_slices

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 24 << 20
_MAX_CACHED_CHUNKS = 32
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_WORDS_PER_BATCH = 1_000
_PROBE_TEXT = " It's 12 o'clock,\tsaid\n\nÉmile:  \x0b\x0c(twice) -\r\n- ok \u0301a "

_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
_LETTER, _MARK, _SPACE = 1, 2, 4


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Read a tokenizer file on the driver and broadcast its contents for :func:`encoder`."""
    prepare_workers(spark)
    definition = Path(path or default_tokenizer_path()).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that discards whitespace encodes each word independently of its context. When a
    probe text detects this, about 24 MB of words and their ids are cached. If the tokenizer also
    encodes each run of letters independently, words are cached without surrounding punctuation,
    and plain words are passed directly to its model.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = _WORD_IDS_SCHEMA.empty_table()
        self._reuses = np.zeros(0, np.uint32)
        self._plain = (
            _PlainWordEncoder(self._tokenizer)
            if _PlainWordEncoder.suit(self._tokenizer)
            else None
        )
        self._byte_kinds = _byte_kinds(self._plain.marks if self._plain else "")
        per_word_ids = np.concatenate(
            [_ids(self._tokenizer, word) for word in _PROBE_TEXT.split()]
        )
        self.by_word = np.array_equal(_ids(self._tokenizer, _PROBE_TEXT), per_word_ids)
        if self.by_word:
            # Words never contain spaces, so a space token can delimit the words in a batch.
            self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
            self._separator = self._tokenizer.token_to_id(" ")

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
        """Yield each text's ids in order, a few MB of text at a time. Nulls are treated as empty."""
        for batch_slice in iter_batch_slices(texts):
            chunk = texts[batch_slice].fill_null("")
            if self.by_word:
                yield self._encode_by_word(chunk)
            else:
                ids = [_ids(self._tokenizer, text.as_py()).tobytes() for text in chunk]
                yield pa.array(ids, pa.large_binary())

    def _encode_by_word(self, texts: pa.Array) -> pa.LargeBinaryArray:
        words, first_word_indices = _split_words(texts, self._byte_kinds)
        dictionary_array = words.dictionary_encode()
        ids = (
            self._look_up(dictionary_array.dictionary)
            .cast(pa.large_binary())
            .take(dictionary_array.indices)
        )
        # The ids of a text's words are already contiguous, so concatenating them is zero-copy.
        _, offsets, content = ids.buffers()
        return _binary_array_from_offsets(
            np.frombuffer(offsets, np.int64)[first_word_indices], content
        )

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the ids of each word, encoding and caching misses. ``words`` must be distinct."""
        word_indices = (
            pc.index_in(self._remembered["word"], words).fill_null(-1).to_numpy()
        )
        is_cache_hit = word_indices >= 0
        cached_ids = self._remembered["ids"].filter(is_cache_hit)
        order = np.full(len(words), -1)
        order[word_indices[is_cache_hit]] = np.arange(len(cached_ids))

        miss_indices = np.flatnonzero(order < 0)
        order[miss_indices] = len(cached_ids) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        new_ids = self._encode_unseen(
            pc.ascii_ltrim_whitespace(new_words.cast(pa.string()))
        )
        self._reuses += is_cache_hit
        self._remember(pa.table([new_words, new_ids], schema=_WORD_IDS_SCHEMA))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(order)

    def _remember(self, new: pa.Table) -> None:
        """Cache words and their ids, first evicting the least frequently used entries if full."""
        while self._remembered.nbytes > _MAX_REMEMBERED_BYTES:
            retained_indices = np.argsort(~self._reuses, kind="stable")[
                : len(self._reuses) * 3 // 4
            ]
            self._remembered = self._remembered.take(retained_indices)
            # Decay the hit counts so the cache adapts when the corpus changes language.
            self._reuses = self._reuses[retained_indices] // 2
        self._remembered = pa.concat_tables([self._remembered, new])
        self._reuses = np.pad(self._reuses, (0, len(new)))
        if self._remembered["word"].num_chunks > _MAX_CACHED_CHUNKS:
            self._remembered = self._remembered.combine_chunks()

    def _encode_unseen(self, words: pa.StringArray) -> pa.BinaryArray:
        if self._plain is None:
            return _encode_in_batches(self._encode_each, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = _encode_in_batches(self._plain.encode_each, words.filter(is_plain))
        other_ids = _encode_in_batches(self._encode_each, words.filter(~is_plain))
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(order)

    def _encode_each(self, words: pa.StringArray) -> pa.BinaryArray:
        ids = _ids(self._tokenizer, " ".join(words.tolist()) + " ")
        is_separator = ids == self._separator
        return _group_ids_by_word(
            ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words))
        )


class _PlainWordEncoder:
    """Fast path that encodes plain-letter words with the model directly, in about half the time.

    These words only need lowercasing, with no other normalization or splitting. End-of-word tokens
    mark their boundaries, so no separator token is needed.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        model = tokenizer.model
        self._tokenizer = Tokenizer(model)
        self._tokenizer.pre_tokenizer = _with_byte_level(
            pre_tokenizers.WhitespaceSplit()
        )
        vocabulary = self._tokenizer.get_vocab()
        suffix = model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        # A character is only safe to split from a letter if it cannot be in "'s" or an added token.
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.marks = "".join(
            set(string.punctuation + string.digits) - set("'" + added_token_chars)
        )

    @staticmethod
    def suit(tokenizer: Tokenizer) -> bool:
        """Check that the tokenizer encodes each run of letters as one word with an end-of-word id."""
        collapse_whitespace = normalizers.Replace(Regex(r"\s+"), " ")
        expected_normalizer = normalizers.Sequence(
            [normalizers.NFC(), collapse_whitespace, normalizers.Lowercase()]
        )
        expected_pre_tokenizer = _with_byte_level(
            pre_tokenizers.Split(Regex(_PRE_TOKENIZER_PATTERN), "removed", invert=True)
        )
        model = tokenizer.model
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not isinstance(model, models.BPE) or not model.end_of_word_suffix:
            return False
        end_of_word_tokens = [
            byte + model.end_of_word_suffix
            for byte in pre_tokenizers.ByteLevel.alphabet()
        ]
        return (
            repr([tokenizer.normalizer, tokenizer.pre_tokenizer])
            == repr([expected_normalizer, expected_pre_tokenizer])
            and not (model.ignore_merges or model.continuing_subword_prefix)
            and None not in map(model.token_to_id, end_of_word_tokens)
            and not any(
                t.normalized or t.single_word or t.content.isalpha()
                for t in added_tokens
            )
        )

    def encode_each(self, words: pa.StringArray) -> pa.BinaryArray:
        ids = _ids(
            self._tokenizer,
            " ".join(pc.utf8_lower(words).to_numpy(zero_copy_only=False)),
        )
        return _group_ids_by_word(ids, np.flatnonzero(self._ends_word[ids]) + 1)


def _with_byte_level(
    pre_tokenizer: pre_tokenizers.PreTokenizer,
) -> pre_tokenizers.PreTokenizer:
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return pre_tokenizers.Sequence([pre_tokenizer, byte_level])


def _byte_kinds(marks: str) -> bytes:
    """Build a ``bytes.translate`` table mapping each byte to its kind, or 0 if unclassified."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(string.ascii_letters.encode())] = _LETTER
    kinds[list(marks.encode())] = _MARK
    kinds[list(string.whitespace.encode())] = _SPACE
    return kinds.tobytes()


def _split_words(
    texts: pa.Array, byte_kinds: bytes
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split all texts into one flat array of words and return it with each text's offset in it.

    A new word starts at each whitespace character and at each boundary between a letter and a mark.
    """
    text_bytes = texts.cast(pa.large_binary()).tolist()
    content = b"".join(text_bytes)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    kinds = np.frombuffer(content.translate(byte_kinds), np.uint8)
    is_boundary = np.append(kinds == _SPACE, True)
    is_boundary[1:-1] |= (kinds[:-1] | kinds[1:]) == (_LETTER | _MARK)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _binary_array_from_offsets(word_offsets, content).cast(
        pa.binary()
    ), np.searchsorted(word_offsets, text_offsets)


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, dtype=ID_TYPE)


def _encode_in_batches(
    encode_batch: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.BinaryArray:
    batches = (
        words[i : i + _WORDS_PER_BATCH] for i in range(0, len(words), _WORDS_PER_BATCH)
    )
    return pa.chunked_array(map(encode_batch, batches), pa.binary()).combine_chunks()


def _group_ids_by_word(ids: np.ndarray, word_ends: np.ndarray) -> pa.BinaryArray:
    return _binary_array_from_offsets(
        np.append(0, word_ends) * ID_TYPE.itemsize, ids
    ).cast(pa.binary())


def _binary_array_from_offsets(
    offsets: np.ndarray, content: Buffer
) -> pa.LargeBinaryArray:
    """Build a binary array from the slices of ``content`` between consecutive 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
