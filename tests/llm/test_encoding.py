"""Tests for token encoding. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import json
import string
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from listinglens.llm import encoding
from listinglens.llm.encoding import ID_TYPE, Encoder, default_tokenizer_path
from tests.llm.corpus import generate_text

FRAGMENTS = [
    *" \n.-_=<|'7JéİΣ\u030c\u0338",
    "s",
    "re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
FRAGMENT_COMBINATIONS = list(map("".join, product(FRAGMENTS, repeat=3)))


@pytest.fixture
def definition():
    return Path(default_tokenizer_path()).read_text(encoding="utf-8")


def encode_to_ids(encoder, texts, text_type=pa.string()):
    chunks = encoder.encode(pa.array(texts, text_type))
    return [
        np.frombuffer(ids, ID_TYPE).tolist()
        for chunk in chunks
        for ids in chunk.tolist()
    ]


def encode_with_reference(definition, texts):
    encodings = Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoded.ids for encoded in encodings]


def make_spy_encoder(definition):
    """Return an encoder and a getter for all text sent through its full tokenizer pipeline so far."""
    encoder = Encoder(definition)
    encoder._tokenizer = Mock(wraps=encoder._tokenizer)
    calls = encoder._tokenizer.encode_batch_fast.call_args_list
    return encoder, lambda: " ".join(text for call in calls for text in call.args[0])


def test_plain_words_skip_per_word_normalization_and_pre_tokenization(definition):
    texts = [
        generate_text(1, 500),
        generate_text(2, 500, "sv").title(),
        generate_text(3, 500, "el").upper(),
    ]
    encoder, get_tokenizer_input = make_spy_encoder(definition)
    assert encode_to_ids(encoder, texts) == encode_with_reference(definition, texts)
    assert get_tokenizer_input() == ""


def test_word_is_cached_once_regardless_of_trailing_punctuation(definition):
    words = set(generate_text(1, 500).split())
    suffixes = ["", ",", ".", "?!", "),", "2"]
    texts = [f" {word}{suffix}" for word in words for suffix in suffixes]
    encoder = Encoder(definition)
    assert encode_to_ids(encoder, texts) == encode_with_reference(definition, texts)
    assert len(encoder._remembered) < len(words) + len(suffixes)


def test_full_cache_admits_and_retains_new_frequent_word(definition, monkeypatch):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 50_000)
    encoder, get_tokenizer_input = make_spy_encoder(definition)
    for batch in range(200):
        unique_words = [str(10_000 + 20 * batch + n) for n in range(20)]
        encode_to_ids(
            encoder, [*unique_words, "o'clock"] if batch >= 100 else unique_words
        )
    assert get_tokenizer_input().count("o'clock") <= 2
    assert encoder._remembered.nbytes < 51_000


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_characters_adjacent_to_letters_match_reference_tokenizer(
    definition, text_type
):
    texts = [f"{c} a{c} {c}a A{c}{c}b" for c in map(chr, range(0x2200))]
    texts += [
        "".join(parts)
        for parts in product("a", string.printable, string.printable, "s")
    ]
    texts += FRAGMENT_COMBINATIONS
    assert encode_to_ids(
        Encoder(definition), texts, text_type
    ) == encode_with_reference(definition, texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0].update(
            pattern={"Regex": r"\S+"}
        ),
        lambda config: config["pre_tokenizer"]["pretokenizers"][1].update(
            add_prefix_space=True
        ),
        lambda config: config["model"].update(ignore_merges=True),
        lambda config: config["model"].update(end_of_word_suffix=None),
        lambda config: config["added_tokens"][0].update(content="res"),
        lambda config: config["added_tokens"][0].update(content="re.s"),
        lambda config: config["added_tokens"][0].update(content="-s", single_word=True),
    ],
)
def test_custom_tokenizer_configs_match_reference_tokenizer(definition, change):
    config = json.loads(definition)
    change(config)
    config_json = json.dumps(config)
    assert encode_to_ids(
        Encoder(config_json), FRAGMENT_COMBINATIONS
    ) == encode_with_reference(config_json, FRAGMENT_COMBINATIONS)
