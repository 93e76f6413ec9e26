"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features use fixed word lists and a lexicon learned from the labels. To prevent target leakage,
training features are computed out of fold: each example uses a lexicon learned from the other
folds. Inference uses the lexicon learned from all folds.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.boosting import BoostedTrees, fit_boosted_trees
from listinglens.llm.columns import named_struct, unique_column_name, with_struct_fields
from listinglens.llm.sampling import sample_labelled_texts, lot
from listinglens.llm.tasks import apply_to_text
from listinglens.llm.toxicity_features import (
    ABUSE_WORD_LISTS,
    FeatureExtractor,
    Lexicon,
    Term,
    learnable_terms,
)
from listinglens.sources.workspace import materialize

_FOLDS = 5
_CALIBRATION_FRACTION = 0.25
# In scripts without spaces each character is a word, so also learn n-grams up to this length.
_MAX_NGRAM_WORDS = 4
# A term must meet these minimums for toxic example count, z-score and log odds to be learned.
_MIN_TOXIC_EXAMPLES = 2
_MIN_Z_SCORE = 2.5
_MIN_LOG_ODDS = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``calibration`` is None unless its split contained both classes."""

    describer: FeatureExtractor
    trees: BoostedTrees
    calibration: IsotonicRegressionModel | None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    word_lists: Mapping[str, Iterable[str]] = ABUSE_WORD_LISTS,
    max_examples: int = 40_000,
    max_learned_words: int = 500_000,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents whose ``toxic`` in ``labels`` is 0 or 1.

    The trees are trained on 75% of the examples and calibrated on the rest. The lexicon contains
    every term significantly associated with toxic examples. Because it is broadcast, exceeding
    ``max_learned_words`` terms raises ``ValueError``. Null and conflicting labels are skipped. If
    only one class is present, every text is scored as that class; with no examples the score is 0.
    """
    sample = sample_labelled_texts(docs, labels, "toxic", max_examples)
    sample = materialize(
        sample.withColumn("fold", (lot("doc_id", seed=1) * _FOLDS).cast("int"))
    )
    log_odds = _learn_term_log_odds(sample, max_learned_words)
    out_of_fold_lexicon = Lexicon(
        {term: odds[:_FOLDS] for term, odds in log_odds.items()}, _FOLDS
    )
    full_lexicon = Lexicon({term: odds[_FOLDS:] for term, odds in log_odds.items()}, 1)

    features = _feature_vectors(
        sample, FeatureExtractor(word_lists, out_of_fold_lexicon)
    )[F.col("fold")]
    examples = materialize(sample.select("doc_id", "label", features.alias("features")))
    is_calibration = lot("doc_id", seed=2) < _CALIBRATION_FRACTION
    trees = fit_boosted_trees(examples.filter(~is_calibration))
    calibration_df = trees.with_probability(
        examples.filter(is_calibration), F.col("features"), "raw_score"
    )
    return ToxicityModel(
        FeatureExtractor(word_lists, full_lexicon),
        trees,
        _fit_calibration(calibration_df),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and the uncalibrated ``raw_score``.

    Calibration maps ranges of raw scores to a single value, so use ``raw_score`` to break ties when
    ranking. Null text is scored as empty text, whose features are all 0. Rows are scored
    independently, without truncation or a shuffle. Duplicate rows get the same score, and empty
    input returns an empty result.
    """
    features_col = unique_column_name(docs, "features")
    featurized = with_struct_fields(
        docs, named_struct(**{features_col: _feature_vectors(docs, model.describer)[0]})
    )
    scored = model.trees.with_probability(
        featurized, F.col(features_col), "raw_score"
    ).drop(features_col)
    if model.calibration is None:
        return scored.withColumn("score", F.col("raw_score"))
    return model.calibration.transform(scored.drop("score"))


def _feature_vectors(docs: DataFrame, extractor: FeatureExtractor) -> Column:
    return apply_to_text(
        docs.sparkSession, FeatureExtractor.vectors, extractor, "ARRAY<ARRAY<DOUBLE>>"
    )


def _fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    # Pre-aggregate to avoid skew: most clean examples share one raw score, and MLlib would send
    # them all to a single task.
    aggregations = F.avg("label").alias("label"), F.count("*").alias("examples")
    points = materialize(scored.groupBy("raw_score").agg(*aggregations))
    if points.agg(F.avg("label")).first()[0] in (None, 0, 1):
        return None
    column_params = {
        "featuresCol": "raw_score",
        "weightCol": "examples",
        "predictionCol": "score",
    }
    return IsotonicRegression(**column_params).fit(points)


def _learn_term_log_odds(sample: DataFrame, max_words: int) -> dict[Term, list[float]]:
    """Map terms to their log odds ratios: one per held-out fold, then one over all folds.

    Ratios that do not meet the significance thresholds are set to 0.
    """
    is_toxic = F.col("label") == 1
    # No example is in fold _FOLDS, so the last filter selects the full sample.
    fold_filters = [F.col("fold") != fold for fold in range(_FOLDS + 1)]
    class_counts = [
        F.array(
            *(F.count_if(class_filter & fold_filter) for fold_filter in fold_filters)
        ).alias(name)
        for name, class_filter in (("toxic", is_toxic), ("clean", ~is_toxic))
    ]
    totals = sample.agg(*class_counts).first()

    def significant_log_odds(fold: int) -> Column:
        """Return the log odds ratio with add-0.5 smoothing, or 0 if it is not significant."""
        in_toxic = F.col("toxic")[fold]
        in_clean = F.col("clean")[fold]
        without_term = totals.toxic[fold] - in_toxic, totals.clean[fold] - in_clean
        a, b, c, d = (count + 0.5 for count in (in_toxic, in_clean, *without_term))
        log_odds = F.log(a * d / (b * c))
        z_score = log_odds / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        is_significant = (in_toxic >= _MIN_TOXIC_EXAMPLES) & (z_score >= _MIN_Z_SCORE)
        return F.when(is_significant & (log_odds >= _MIN_LOG_ODDS), log_odds).otherwise(
            0.0
        )

    return_type = "ARRAY<ARRAY<BIGINT>>"
    terms = apply_to_text(
        sample.sparkSession, learnable_terms, _MAX_NGRAM_WORDS, return_type
    )
    term_counts = (
        sample.select(
            "fold", "label", F.posexplode(terms).alias("more_words", "hashes")
        )
        .withColumn("hash", F.explode("hashes"))
        .groupBy("more_words", "hash")
        .agg(*class_counts)
    )
    log_odds = F.array(*map(significant_log_odds, range(len(fold_filters))))
    significant_terms = term_counts.filter(F.array_max(log_odds) > 0).select(
        "more_words", "hash", log_odds
    )
    rows = significant_terms.take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(
            f"Over {max_words} words mark toxic examples; raise max_learned_words"
        )
    return {
        Term(extra_words + 1, term_hash): odds for extra_words, term_hash, odds in rows
    }
