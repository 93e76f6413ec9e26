"""Left-to-right byte-pair encoding (BPE) that uses backtracking instead of a merge queue.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (van Antwerpen and Neubeck 2024). The encoder tries the longest token at each
position first, then shorter ones, and backtracks if none is compatible with the previous token.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

from ahocorasick import Automaton

_PAIR_CACHE_SIZE = 1 << 17


class Segmenter:
    """Splits text into the tokens produced by BPE merges ranked by ``scores``."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._automaton = Automaton()
        # A token that its own characters do not merge into cannot appear in any encoding.
        reachable = {
            token for token in scores if len(token) > 1 and len(self.merge(token)) == 1
        }
        self._next_shorter = {}
        for token in reachable:
            self._automaton.add_word(token, token)
            prefixes = (token[:end] for end in range(len(token) - 1, 1, -1))
            self._next_shorter[token] = next(
                filter(reachable.__contains__, prefixes), token[0]
            )
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def segment(self, text: str) -> list[str]:
        """Tokenize ``text`` in linear time, with the same result as :meth:`merge`."""
        longest_match = [*text, None]
        if self._next_shorter:
            for last_index, token in self._automaton.iter(text):
                longest_match[last_index + 1 - len(token)] = token

        dead_end_bitmap = bytearray(len(text) // 8 + 1)
        tokens, position, token = [], 0, longest_match[0]
        while position < len(text):
            if token is None:
                dead_end_bitmap[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            end = position + len(token)
            is_dead_end = dead_end_bitmap[end >> 3] >> (end & 7) & 1
            if is_dead_end or (tokens and not self._compatible(tokens[-1], token)):
                token = self._next_shorter.get(token)
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no pair can merge."""
        get_score = self._scores.get
        tokens = list(text)
        pair_scores = [
            get_score(left + right, -inf) for left, right in pairwise(tokens)
        ]
        while (best_score := max(pair_scores, default=-inf)) > -inf:
            index = pair_scores.index(best_score)
            tokens[index] += tokens.pop(index + 1)
            del pair_scores[index]
            if index > 0:
                pair_scores[index - 1] = get_score(
                    tokens[index - 1] + tokens[index], -inf
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(tokens[index] + tokens[index + 1], -inf)
        return tokens

    def _stay_apart(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]
