"""Dense text features for the toxicity model."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from listinglens.llm.characters import (
    HashIndex,
    Words,
    code_points,
    is_in_class,
    iter_segments,
    window_hashes,
    extract_words,
)

# Common abusive English words, used to bootstrap the model when labels are scarce.
ABUSE_WORD_LISTS = {
    "insult": """
        bastard clown creep disgusting dumb fool freak idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid trash ugly vermin worthless
    """.split(),
    "profanity": "asshole bitch bullshit crap damn dick fuck fucking piss shit slut whore".split(),
    "threat": "behead choke hate kill lynch murder punch shoot stab strangle".split(),
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself yourselves du dich dir dein deine euch tu toi vous votre usted ustedes
""".split()
# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457", "oieast", strict=True))

# A word counts as targeting the reader if it is within this many words of a second-person pronoun.
_PROXIMITY_WORDS = 5
# Minimum log odds for a learned term to count as strong.
_STRONG_LOG_ODDS = 3.0
# Maximum lookbehind needed by any character pattern.
_CONTEXT_CHARS = 2


class Term(NamedTuple):
    """An n-gram, identified by its length in ``words`` and its signed 64-bit hash."""

    words: int
    hash: int


def learnable_terms(max_run_words: int, text: str) -> list[np.ndarray]:
    """Return distinct hashes of words and of n-grams of one-character words, grouped by length."""
    words = _normalized_words(text)
    multichar_cumsum = np.concatenate([[0], np.cumsum(words.ends - words.starts > 1)])
    terms = [window_hashes(words.hashes, 1)]
    for width in range(2, max_run_words + 1):
        is_single_char_run = multichar_cumsum[width:] == multichar_cumsum[:-width]
        terms.append(window_hashes(words.hashes, width)[is_single_char_run])
    return [np.unique(hashes).view(np.int64) for hashes in terms]


class Lexicon:
    """Maps words and phrases to weight vectors, normalizing case and leetspeak digits.

    Entries that are equal after normalization are merged by taking the element-wise maximum of
    their weights. An entry that contains no words raises ``ValueError``.
    """

    def __init__(
        self, weights: Mapping[str | Term, Sequence[float]], width: int
    ) -> None:
        terms = [
            _to_term(entry) if isinstance(entry, str) else entry for entry in weights
        ]
        hashes = np.array([term.hash for term in terms], dtype=np.int64).view(np.uint64)
        keys, rows = np.unique(hashes, return_inverse=True)
        self._index = HashIndex(keys)
        self._lengths = {1, *(term.words for term in terms)}
        self._weights = np.full((len(keys), width), -np.inf)
        np.maximum.at(
            self._weights, rows, np.reshape(list(weights.values()), (-1, width))
        )

    @classmethod
    def of_lists(cls, word_lists: Iterable[Iterable[str]]) -> Lexicon:
        """Build a multi-hot lexicon, where weight i is 1 if list i contains the entry, else 0."""
        sets = [set(words) for words in word_lists]
        return cls(
            {word: [word in other for other in sets] for s in sets for word in s},
            len(sets),
        )

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of all matches in ascending order, and their weights."""
        matches = (
            self._index.find(window_hashes(words.hashes, n)) for n in self._lengths
        )
        positions, rows = map(np.concatenate, zip(*matches, strict=True))
        order = positions.argsort(kind="stable")
        return positions[order], self._weights[rows[order]]


class FeatureExtractor:
    """Computes one feature vector for each set of log odds in the ``learned`` lexicon."""

    def __init__(
        self, word_lists: Mapping[str, Iterable[str]], learned: Lexicon
    ) -> None:
        self._list_names = list(word_lists)
        self._listed = Lexicon.of_lists([SECOND_PERSON_WORDS, *word_lists.values()])
        self._learned = learned

    def vectors(self, text: str) -> list[list[float]]:
        return np.column_stack(
            np.broadcast_arrays(*self.features(text).values())
        ).tolist()

    def features(self, text: str) -> dict[str, float | np.ndarray]:
        counts = Counter(self._word_counts(text))
        overlap = ""
        for segment in iter_segments(text):
            counts.update(_character_counts(overlap + segment))
            if overlap:
                counts.subtract(_character_counts(overlap))
            overlap = (overlap + segment[-_CONTEXT_CHARS:])[-_CONTEXT_CHARS:]
        n_words = max(counts["words"], 1)
        n_letters = max(counts["letters"], 1)
        return {
            **{
                f"{name}_density": counts["listed", name] / n_words
                for name in self._list_names
            },
            "listed_words": counts["listed"],
            "listed_density": counts["listed"] / n_words,
            "learned_density": counts["learned"] / n_words,
            "strong_words": counts["strong"],
            "strong_density": counts["strong"] / n_words,
            "log_odds_density": counts["log_odds"] / n_words,
            "second_person_density": counts["second_person"] / n_words,
            "aimed_density": counts["aimed"] / n_words,
            "capital_rate": counts["capitals"] / n_letters,
            "exclamation_rate": counts["exclamations"] / n_words,
            "punctuation_rate": counts["punctuation"] / n_words,
            "masked_letter_rate": counts["masked"] / n_words,
            "stretched_letter_rate": counts["stretched"] / n_words,
            "spelled_out_rate": counts["spelled_out"] / n_words,
            "words": counts["words"],
        }

    def _word_counts(self, text: str) -> dict:
        words = _normalized_words(text)
        listed_pos, membership = self._listed.find(words)
        pronoun_pos = listed_pos[membership[:, 0] > 0]
        abuse_pos = listed_pos[membership[:, 1:].any(axis=1)]
        learned_pos, log_odds = self._learned.find(words)
        is_strong = log_odds >= _STRONG_LOG_ODDS
        is_targeted = _is_near(learned_pos, pronoun_pos) & ~_is_near(
            learned_pos, abuse_pos, distance=0
        )
        is_single_char = words.ends - words.starts == 1
        counts_by_list = zip(
            self._list_names, membership[:, 1:].sum(axis=0), strict=True
        )
        return {
            **{("listed", name): count for name, count in counts_by_list},
            "words": len(words.hashes),
            "listed": len(abuse_pos),
            "learned": (log_odds > 0).sum(axis=0),
            "strong": is_strong.sum(axis=0),
            "log_odds": log_odds.sum(axis=0),
            "second_person": len(pronoun_pos),
            "aimed": is_strong[is_targeted].sum(axis=0)
            + np.count_nonzero(_is_near(abuse_pos, pronoun_pos)),
            "spelled_out": np.count_nonzero(
                is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
            ),
        }


def _character_counts(text: str) -> dict[str, int]:
    codes = code_points(text)
    is_letter = is_in_class(codes, r"\p{L}")
    is_repeat = is_letter[1:] & (codes[1:] == codes[:-1])
    masks = {
        "letters": is_letter,
        "capitals": is_in_class(codes, r"\p{Lu}"),
        "exclamations": is_in_class(codes, "[!?]"),
        "punctuation": is_in_class(codes, r"[\p{P}\p{S}]"),
        "masked": is_letter[:-2]
        & is_in_class(codes[1:-1], "[0-9*@$#!]")
        & is_letter[2:],
        "stretched": is_repeat[1:] & is_repeat[:-1],
    }
    return {name: np.count_nonzero(mask) for name, mask in masks.items()}


def _normalized_words(text: str) -> Words:
    text = text.casefold()
    for digit, letter in _LEETSPEAK_MAP.items():
        text = text.replace(digit, letter)
    return extract_words(text)


def _to_term(entry: str) -> Term:
    word_hashes = _normalized_words(entry).hashes
    if not len(word_hashes):
        raise ValueError(
            f"The lexicon entry {entry!r} has no word, so it could never be found"
        )
    return Term(
        len(word_hashes),
        int(window_hashes(word_hashes, len(word_hashes)).view(np.int64)[0]),
    )


def _is_near(
    positions: np.ndarray, targets: np.ndarray, distance: int = _PROXIMITY_WORDS
) -> np.ndarray:
    """Return a mask of the positions within ``distance`` of any of the sorted ``targets``."""
    lower_bound = targets.searchsorted(positions - distance)
    return lower_bound < targets.searchsorted(positions + distance, side="right")
