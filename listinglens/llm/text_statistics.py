"""Per-document text counts and ratios, computed using only built-in Spark functions.

Words are delimited by ASCII whitespace, and lines by ``\\n``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import (
    index_range,
    let,
    named_struct,
    share,
    with_struct_fields,
)

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full ``text`` to ``docs``. All are 0 for null text.

    * ``n_words``, ``word_chars``: words, and the code points they contain;
    * ``n_symbols``: occurrences of ``# * $ % & | < >``;
    * ``n_capitals``, ``n_digits``, ``n_exclamations``: uppercase letters, digits, ``!`` and ``?``;
    * ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    * ``n_repeat_words``: words covered by any trigram that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def count_chars(character_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_exclamations": count_chars("!?"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return named_struct(
            **{name: value.cast("long") for name, value in values.items()}
        )

    statistics = let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_counts(words, lines)),
    )
    return with_struct_fields(docs, statistics)


def ratios() -> dict[str, Column]:
    """Return the metrics available to rules, derived from the :func:`with_statistics` columns."""
    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    n_lines = F.col("n_lines")
    return {
        "words": n_words.cast("double"),
        "mean_word_length": share(n_chars, n_words),
        "words_per_line": share(n_words, n_lines),
        "symbols_per_word": share(F.col("n_symbols"), n_words),
        "exclamations_per_word": share(F.col("n_exclamations"), n_words),
        "capital_share": share(F.col("n_capitals"), n_chars),
        "digit_share": share(F.col("n_digits"), n_chars),
        "duplicate_line_share": share(F.col("n_dup_lines"), n_lines),
        "repeated_word_share": share(F.col("n_repeat_words"), n_words),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram, in O(n log n) time in the number of words.

    Each n-gram is packed into an integer with its hash in the high bits and its position in the low
    bits. Sorting these finds the few n-grams with a duplicate hash. Only those candidates are then
    sorted by their text, which rules out hash collisions and makes the count exact.
    """

    def ngram_at(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_WINDOW_WORDS)]

    def pack_key(position: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(position)), _POSITION_BITS).bitwiseOR(
            position
        )

    def unpack_key(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return named_struct(
            words=F.concat_ws(" ", *ngram_at(position)), position=position
        )

    keys = F.transform(index_range(F.size(words) - _WINDOW_WORDS + 1), pack_key)
    candidates = _filter_duplicates(keys, lambda key: F.shiftright(key, _POSITION_BITS))
    repeats = _filter_duplicates(
        F.transform(candidates, unpack_key), lambda ngram: ngram.words
    )
    covered = F.transform(
        repeats.position, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the elements whose key occurs more than once. ``values`` must sort by that key first."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)
