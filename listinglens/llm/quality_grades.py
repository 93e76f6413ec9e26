"""Grade documents using ordinal regression on hashed text features (McCullagh 1980).

A single weight vector gives each text a latent quality score, and ordered thresholds convert it to
P(grade >= g) = sigmoid(quality - threshold of g). All grades therefore share the same weights, and
this probability never increases with g.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.characters import (
    WORD_CHARACTER,
    code_points,
    is_in_class,
    mix_hash,
    iter_segments,
    extract_words,
)
from listinglens.llm.columns import named_struct, with_struct_fields
from listinglens.llm.ordinal_regression import SparseRows, fit_cumulative_link
from listinglens.llm.sampling import sample_labelled_texts, lot
from listinglens.llm.tasks import apply_to_text
from listinglens.sources.workspace import materialize

_FEATURES_SCHEMA = "buckets ARRAY<INT>, values ARRAY<FLOAT>"
_REPEAT_NGRAM_WORDS = 3


@dataclass(frozen=True)
class GradeModel:
    """A fitted ordinal regression model.

    ``thresholds[i]`` separates ``grades[i]`` from ``grades[i + 1]``; both are sorted ascending.
    """

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def latent_quality(self, text: str) -> float:
        buckets, values = hashed_features(len(self.weights), text)
        return float(self.weights[buckets] @ values)

    def probability_at_least(self, grade: float, latent: Column) -> Column:
        num_lower = sum(known_grade < grade for known_grade in self.grades)
        if num_lower in (0, len(self.grades)):
            return F.lit(0.0 if num_lower else 1.0)
        return 1 / (1 + F.exp(self.thresholds[num_lower - 1] - latent))

    def expected_grade(self, latent: Column) -> Column:
        grade_gaps = zip(self.grades[1:], np.diff(self.grades).tolist(), strict=True)
        increments = (
            gap * self.probability_at_least(grade, latent) for grade, gap in grade_gaps
        )
        return sum(increments, F.lit(float(self.grades[0])))


def hashed_features(buckets: int, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's non-empty hash buckets and the square roots of their relative frequencies.

    The vector is either empty or has unit L2 norm, regardless of text length.
    """
    indices = np.empty(0, dtype=np.int32)
    counts = np.empty(0)
    for terms in _terms(text):
        new_indices, new_counts = np.unique(
            (terms % buckets).astype(np.int32), return_counts=True
        )
        if len(indices):
            new_indices, inverse = np.unique(
                np.concatenate([indices, new_indices]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        indices, counts = new_indices, new_counts
    return indices, np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def _terms(text: str) -> Iterator[np.ndarray]:
    """Yield hashes of words, their first characters, recent-repeat flags and non-word characters."""
    words, offset = extract_words(text), 0
    is_repeat = np.zeros(len(words.hashes), dtype=bool)
    for lag in range(1, _REPEAT_NGRAM_WORDS + 1):
        is_repeat[lag:] |= words.hashes[lag:] == words.hashes[:-lag]
    for chars in map(code_points, iter_segments(text)):
        word_slice = slice(*words.starts.searchsorted([offset, offset + len(chars)]))
        separators = chars[~is_in_class(chars, WORD_CHARACTER)]
        term_groups = [
            words.hashes[word_slice],
            chars[words.starts[word_slice] - offset],
            is_repeat[word_slice],
            separators,
        ]
        offset += len(chars)
        namespaced = [
            terms + np.uint64(namespace << 32)
            for namespace, terms in enumerate(term_groups)
        ]
        yield mix_hash(np.concatenate(namespaced))


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    buckets: int = 1 << 18,
    penalty: float = 0.02,
    max_examples: int = 20_000,
    max_feature_values: int = 5_000_000,
) -> GradeModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    The model is fitted on a random sample of at most ``max_examples`` whole documents, with at most
    ``max_feature_values`` non-zero features in total. ``penalty`` is the L2 regularization strength
    relative to the summed log loss. Null and conflicting ratings are ignored. If only one grade
    occurs the model always predicts it, and with no ratings it always predicts grade 0. Raises
    ``ValueError`` if ``max_feature_values`` excludes every sampled example of some grade.
    """
    features = apply_to_text(
        docs.sparkSession, hashed_features, buckets, _FEATURES_SCHEMA
    )
    sample = with_struct_fields(
        sample_labelled_texts(docs, ratings, "grade", max_examples), features
    )
    sample = materialize(sample.drop("text").withColumn("lot", lot("doc_id", seed=1)))
    sizes = (
        sample.select("lot", "label", F.size("buckets").alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    over_budget_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"]) > max_feature_values
    ]
    examples = (
        sample.filter(F.col("lot") < over_budget_keys.min(initial=1.0))
        .toArrow()
        .sort_by("lot")
    )

    grades, levels = np.unique(examples["label"], return_inverse=True)
    if missing_grades := sorted(set(sizes["label"].to_pylist()) - set(grades.tolist())):
        raise ValueError(
            f"max_feature_values leaves no example of the grades {missing_grades}"
        )
    if len(grades) < 2:
        return GradeModel(np.zeros(buckets), tuple(grades.tolist()) or (0,), ())
    active_buckets, columns = np.unique(
        pc.list_flatten(examples["buckets"]), return_inverse=True
    )
    feature_matrix = SparseRows(
        lengths=pc.list_value_length(examples["buckets"]).to_numpy(),
        columns=columns,
        values=pc.list_flatten(examples["values"]).to_numpy(),
        width=len(active_buckets),
    )
    weights = np.zeros(buckets)
    weights[active_buckets], thresholds = fit_cumulative_link(
        feature_matrix, levels, penalty
    )
    return GradeModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))


def grade_documents(
    docs: DataFrame, model: GradeModel, *, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``latent_quality``, ``expected_grade``, ``tail_probability`` and ``kept`` to ``docs``.

    ``tail_probability`` is P(grade >= ``min_grade``), and a document is kept if that is at least
    ``min_probability``. A null text or one without words has latent quality 0, so its grade depends
    only on the thresholds; it is never kept. Each row is scored independently on its full text,
    without a shuffle. Duplicate rows get the same result, and empty input gives empty output.
    """
    score = apply_to_text(docs.sparkSession, GradeModel.latent_quality, model, "DOUBLE")
    latent = F.col("latent_quality")
    tail_probability = model.probability_at_least(min_grade, latent)
    has_words = F.coalesce("text", F.lit("")).rlike(WORD_CHARACTER)
    return with_struct_fields(docs, named_struct(latent_quality=score)).withColumns(
        {
            "expected_grade": model.expected_grade(latent),
            "tail_probability": tail_probability,
            "kept": has_words & (tail_probability >= min_probability),
        }
    )
