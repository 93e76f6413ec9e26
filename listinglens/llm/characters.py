"""Characters and words of a text as numpy arrays, for the operators that hash them in tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

SEGMENT_CHARS = 1 << 18

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Scripts written without spaces, in which every character is taken as a word.
_UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"

# The constants of the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words of a text: their 64-bit hashes, and their half-open ranges of characters."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def iter_segments(text: str) -> Iterator[str]:
    """All of ``text`` in consecutive parts, at least one, so that arrays per character stay small.

    Parts end anywhere. Whoever reads them carries over what the next one needs, so that no result
    depends on ``SEGMENT_CHARS``.
    """
    for start in range(0, max(len(text), 1), SEGMENT_CHARS):
        yield text[start : start + SEGMENT_CHARS]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype="<u4")


def is_in_class(points: np.ndarray, character_class: str) -> np.ndarray:
    """Which code points are in a character class, given as a regular expression."""
    return _class_table(character_class).take(points)


@cache
def _class_table(character_class: str) -> np.ndarray:
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros(len(points), dtype=bool)
    for run in regex.finditer(f"{character_class}+", all_characters):
        table[run.start() : run.end()] = True
    return table


def mix_hash(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values that spreads each bit over all others."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive values."""
    count = max(len(values) - width + 1, 0)
    hashes = np.full(count, width, dtype=np.uint64)
    for offset in range(width):
        hashes *= _HASH_INCREMENT
        hashes += values[offset : offset + count]
    return mix_hash(hashes)


def extract_words(text: str) -> Words:
    """The runs of letters, marks and digits in a text of any length."""
    parts, offset, begun = [], 0, 0
    for segment in iter_segments(text):
        (hashes, starts, ends), begun = _extract_segment_words(
            code_points(segment), begun
        )
        parts.append(Words(hashes, starts + offset, ends + offset))
        offset += len(segment)
    if len(parts) == 1:
        return parts[0]
    # The parts of a word that spans segments have the same start, and their hashes add up.
    hashes, starts, ends = map(np.concatenate, zip(*parts, strict=True))
    firsts = np.flatnonzero(np.diff(starts, prepend=-1))
    return Words(
        np.add.reduceat(hashes, firsts),
        starts[firsts],
        np.maximum.reduceat(ends, firsts),
    )


def _extract_segment_words(points: np.ndarray, begun: int) -> tuple[Words, int]:
    """The words after ``begun`` characters of an open word, and the same number for the end."""
    inside = is_in_class(points, WORD_CHARACTER)
    joining = inside & ~is_in_class(points, _UNSPACED)
    continues = np.zeros(len(points) + 1, dtype=bool)
    continues[1:-1] = joining[:-1] & joining[1:]
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    lengths = ends - starts
    if begun and joining[0]:
        starts[0] = -begun

    # A word's hash is the sum of a hash of each character together with its place in the word.
    places = (np.flatnonzero(inside) - np.repeat(starts, lengths)).view(np.uint64)
    hashes = np.add.reduceat(
        mix_hash(places << 32 | points[inside]), np.cumsum(lengths) - lengths
    )
    is_open = len(points) and joining[-1]
    return Words(hashes, starts, ends), int(ends[-1] - starts[-1]) if is_open else 0


class HashIndex:
    """Finds the few hashes among many that are in a fixed set."""

    _SLOTS_PER_KEY = 32

    def __init__(self, keys: np.ndarray) -> None:
        """``keys`` must be sorted."""
        self._keys = keys
        self._mask = np.uint64(
            (1 << (self._SLOTS_PER_KEY * len(keys)).bit_length()) - 1
        )
        self._occupied = np.zeros(int(self._mask) + 1, dtype=bool)
        self._occupied[keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the hashes that are keys stand, and where each stands first among the keys."""
        positions = np.flatnonzero(self._occupied[hashes & self._mask])
        found = np.searchsorted(self._keys, hashes[positions])
        equal = self._keys.take(found, mode="clip") == hashes[positions]
        return positions[equal], found[equal]
