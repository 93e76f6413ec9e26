"""Language identification using per-language Bloom filters of character n-grams.

All filters share the same hash functions and are stored bit-sliced, with one bit per language in
each slot. ANDing an n-gram's slots gives the bitmask of the languages whose filters contain it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.characters import (
    code_points,
    is_in_class,
    iter_segments,
    window_hashes,
)
from listinglens.llm.columns import with_struct_fields
from listinglens.llm.sampling import sample_labelled_texts
from listinglens.llm.tasks import apply_to_text, prepare_workers
from listinglens.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = regex.compile(r"\p{L}")
_NGRAM_ORDERS = (2, 3, 4)
# Each hash function uses a different 21-bit slice of the n-gram's 64-bit hash.
_PROBES, _MAX_SLOT_BITS = 3, 21
_NGRAMS_PER_FLUSH = 4_000_000


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, with the most common language first.

    Bit i of each row of ``slots`` corresponds to ``languages[i]``.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(
        cls, ngrams_by_language: dict[str, np.ndarray], slots_per_ngram: int
    ) -> LanguageFilters:
        max_ngrams = max(map(len, ngrams_by_language.values()), default=0)
        num_slots = 1 << min(
            (max_ngrams * slots_per_ngram).bit_length(), _MAX_SLOT_BITS
        )
        slots = np.zeros(
            (num_slots, (len(ngrams_by_language) + 7) // 8), dtype=np.uint8
        )
        fill_ratios = np.zeros(len(ngrams_by_language))
        for bit, hashes in enumerate(ngrams_by_language.values()):
            occupied_slots = np.unique(
                np.concatenate(list(_probe_slots(hashes, num_slots)))
            )
            slots[occupied_slots, bit // 8] |= 1 << bit % 8
            fill_ratios[bit] = len(occupied_slots) / num_slots
        return cls(tuple(ngrams_by_language), slots, fill_ratios**_PROBES)

    def hits(self, hashes: np.ndarray) -> np.ndarray:
        """Count the n-grams that match each language's filter."""
        probed_slots = [
            self.slots.take(slot, axis=0)
            for slot in _probe_slots(hashes, len(self.slots))
        ]
        masks = np.bitwise_and.reduce(probed_slots).T
        bits = range(len(self.languages))
        return np.array(
            [np.count_nonzero(masks[bit // 8] & (1 << bit % 8)) for bit in bits]
        )

    def identify(self, text: str) -> tuple[str, float]:
        hits = np.zeros(len(self.languages))
        num_ngrams = 0
        for hashes in ngram_hashes(text):
            hits += self.hits(hashes)
            num_ngrams += len(hashes)
        if not num_ngrams or not self.languages:
            return UNDETERMINED, 0.0
        # Correct for false positives: a filter matches all members, and others at a known rate.
        fp_rates = self.false_positive_rates
        scores = (hits / num_ngrams - fp_rates) / np.maximum(
            1 - fp_rates, np.finfo(float).eps
        )
        scores = scores.clip(0, 1)
        return self.languages[scores.argmax()], float(scores.max())


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield character n-gram hashes of the case-folded words, with one space around each word.

    Yields one array per segment, or nothing if the text contains no letters.
    """
    if not _LETTER.search(text):
        return
    carryover = code_points("")
    for segment in iter_segments(f" {text.casefold()} "):
        points = np.concatenate([carryover, code_points(segment)])
        is_letter = is_in_class(points, r"[\p{L}\p{M}]")
        follows_letter = np.concatenate([[True], is_letter[:-1]])
        normalized = np.where(is_letter, points, ord(" "))[
            is_letter | follows_letter
        ].astype(np.uint64)
        hashes_by_order = (
            window_hashes(normalized[max(len(carryover) - order + 1, 0) :], order)
            for order in _NGRAM_ORDERS
        )
        yield np.concatenate(list(hashes_by_order))
        carryover = normalized[1 - max(_NGRAM_ORDERS) :].astype(carryover.dtype)


def fit_language_filters(
    labelled_df: DataFrame,
    *,
    max_examples_per_language: int = 5_000,
    min_frequency: float = 1e-5,
    min_relative_frequency: float = 0.2,
    slots_per_ngram: int = 8,
) -> LanguageFilters:
    """Fit each filter on up to ``max_examples_per_language`` rows of ``doc_id, text, lang``.

    An n-gram is added to a language's filter if it meets two thresholds. It must make up at least
    ``min_frequency`` of the language's n-grams, which caps a filter at ``1 / min_frequency``
    entries. It must also be at least ``min_relative_frequency`` times as frequent in that language
    as in any other, which excludes quotations and foreign boilerplate. Rows with a null id or
    language are skipped. More than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    prepare_workers(labelled_df.sparkSession)
    sample_df = sample_labelled_texts(
        labelled_df, labelled_df, "lang", max_examples_per_language, per_label=True
    )
    partial_counts_df = sample_df.mapInArrow(
        _count_ngrams, "lang STRING, ngram BIGINT, count BIGINT"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    )

    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    languages = dict(totals_df.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")

    frequency = F.col("count") / F.col("total")
    selected_ngrams = (
        counts_df.join(F.broadcast(totals_df), "lang")
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency >= min_relative_frequency * F.col("highest"))
        .groupBy("lang")
        .agg(F.collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    ngrams_by_language = dict.fromkeys(languages, np.empty(0, dtype=np.uint64))
    for language, hashes in zip(
        selected_ngrams["lang"], selected_ngrams["ngrams"], strict=True
    ):
        ngrams_by_language[language.as_py()] = hashes.values.to_numpy().view(np.uint64)
    return LanguageFilters.of(ngrams_by_language, slots_per_ngram)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, *, min_score: float = 0.3
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to ``docs``, based only on ``text``.

    The score is the fraction of the text's n-grams found in the predicted language's filter,
    corrected for false positives. Ties go to the language with the most training text. A text is
    accepted if it scores at least ``min_score``; lower scores indicate noise or a language missing
    from the training data.

    Texts that are null, empty or contain no letters are labelled ``und`` with score 0 and are not
    accepted, as is every text if ``filters`` has no languages. Rows are scored independently and
    without a shuffle, so duplicates get identical results and empty input gives empty output. Long
    texts are not truncated.
    """
    result_schema = "lang_pred STRING, score DOUBLE"
    prediction = apply_to_text(
        docs.sparkSession, LanguageFilters.identify, filters, result_schema
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return with_struct_fields(docs, prediction).withColumn("accepted", is_accepted)


def _probe_slots(hashes: np.ndarray, num_slots: int) -> Iterator[np.ndarray]:
    for probe in range(_PROBES):
        yield hashes.view(np.int64) >> probe * _MAX_SLOT_BITS & num_slots - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts by language, a few million at a time, to reduce task output."""
    buffers, num_buffered = defaultdict(list), 0

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while buffers:
            language, hash_arrays = buffers.popitem()
            ngrams, counts = np.unique(
                np.concatenate(hash_arrays).view(np.int64), return_counts=True
            )
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "ngram": ngrams, "count": counts})

    for batch in batches:
        for language, text in zip(batch["label"], batch["text"], strict=True):
            for hashes in ngram_hashes(text.as_py()):
                buffers[language.as_py()].append(hashes)
                num_buffered += len(hashes)
                if num_buffered >= _NGRAMS_PER_FLUSH:
                    yield from flush_counts()
                    num_buffered = 0
    yield from flush_counts()
