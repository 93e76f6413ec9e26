from __future__ import annotations

import random

import numpy as np
import pytest

from listinglens.llm import characters, queries
from listinglens.llm.ordinal_regression import (
    SparseRows,
    fit_cumulative_link,
    penalized_loss,
)
from listinglens.llm.quality_grades import (
    fit_grade_model,
    grade_documents,
    hashed_features,
)
from listinglens.llm.tables import read_table
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade INT"
GRADES = (1, 2, 4, 5)


def to_sparse_rows(dense):
    nonzero_mask = dense != 0
    return SparseRows(
        nonzero_mask.sum(axis=1),
        nonzero_mask.nonzero()[1],
        dense[nonzero_mask],
        dense.shape[1],
    )


def rated_text(number):
    """Generate synthetic text with deliberate symbol noise; lower grades get more noise."""
    noise_rate = (3 - number % 4) / 4
    rng = random.Random(number)
    return " ".join(
        word + "$$" * (rng.random() < noise_rate)
        for word in generate_text(number, 150).split()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = create_docs_df(
        spark, [*((n, rated_text(n)) for n in range(400)), (400, None)]
    )
    grades = [(n, GRADES[n % 4]) for n in range(401)]
    ratings = create_df(spark, [*grades, (None, 9), (3, None)], RATINGS_SCHEMA)
    return fit_grade_model(*map(with_clashing_columns, (docs, ratings)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    loss_args = (
        to_sparse_rows(rng.normal(size=(40, 3)) * (rng.random((40, 3)) < 0.5)),
        np.arange(40) % 4,
        0.3,
    )
    params = rng.normal(size=6)
    loss, gradient = penalized_loss(params, *loss_args)
    loss_deltas = [
        penalized_loss(params + step, *loss_args)[0] - loss for step in 1e-7 * np.eye(6)
    ]
    assert gradient == pytest.approx(np.array(loss_deltas) / 1e-7, abs=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted_params = fit_cumulative_link(to_sparse_rows(features), levels, penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.08
    )


def test_features_have_unit_norm_and_are_independent_of_segment_size(monkeypatch):
    buckets, values = hashed_features(1 << 18, rated_text(1))
    monkeypatch.setattr(characters, "SEGMENT_CHARS", 3)
    segmented_features = hashed_features(1 << 18, rated_text(1))
    assert np.linalg.norm(values) == pytest.approx(1)
    assert segmented_features[0].tolist() == buckets.tolist()
    assert segmented_features[1].tolist() == values.tolist()


def test_predicts_grades_for_unseen_texts(spark, model):
    docs = create_docs_df(spark, [(n, rated_text(n)) for n in range(1_000, 1_200)])
    graded_rows = grade_documents(docs, model, min_grade=3).collect()
    assert model.grades == GRADES and list(model.thresholds) == sorted(model.thresholds)
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in graded_rows]
        )
        < 0.15
    )
    assert (
        np.mean([row.kept == (GRADES[row.doc_id % 4] >= 3) for row in graded_rows])
        > 0.97
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    graded_df = grade_documents(docs, model, min_grade=1).where(
        "expected_grade BETWEEN 1 AND 5"
    )
    assert count_rows(graded_df, "tail_probability", "kept") == {
        (1, False): 4,
        (1, True): 6,
    }
    assert grade_documents(docs.limit(0), model, min_grade=1).isEmpty()


def test_fit_and_predictions_match_dense_reference(spark):
    rng = random.Random(1)
    texts = list(map(rated_text, range(200)))
    buckets = 64
    penalty = 0.02
    levels = np.array(
        [n % 4 if rng.random() < 0.7 else rng.randrange(4) for n in range(200)]
    )
    dense = np.array(
        [np.bincount(*hashed_features(buckets, text), buckets) for text in texts]
    )

    def predict_proba(params):
        cumulative_probs = 1 / (
            1 + np.exp((dense @ params[:buckets])[:, None] - params[buckets:])
        )
        return np.diff(cumulative_probs, prepend=0, append=1)

    def loss(params):
        log_likelihood = np.log(predict_proba(params)[np.arange(200), levels]).sum()
        return penalty / 2 * params[:buckets] @ params[:buckets] - log_likelihood

    def differentiate(func, params):
        steps = 1e-3 * np.eye(len(params))
        return (
            np.array([func(params + step) - func(params - step) for step in steps])
            / 2e-3
        )

    optimum = np.concatenate([np.zeros(buckets), [-1, 0, 1]])
    for _ in range(4):
        optimum -= np.linalg.solve(
            differentiate(lambda params: differentiate(loss, params), optimum),
            differentiate(loss, optimum),
        )

    docs = create_docs_df(spark, enumerate(texts))
    ratings = create_df(
        spark, enumerate(GRADES[level] for level in levels), RATINGS_SCHEMA
    )
    model = fit_grade_model(docs, ratings, buckets=buckets, penalty=penalty)
    fitted_params = np.concatenate([model.weights, model.thresholds])
    assert loss(fitted_params) == pytest.approx(loss(optimum), rel=1e-3)
    graded_pdf = (
        grade_documents(docs, model, min_grade=4).toPandas().sort_values("doc_id")
    )
    assert graded_pdf.expected_grade.to_numpy() == pytest.approx(
        predict_proba(fitted_params) @ GRADES
    )
    assert graded_pdf.tail_probability.to_numpy() == pytest.approx(
        predict_proba(fitted_params)[:, 2:].sum(axis=1)
    )


def test_rejects_max_feature_values_that_empties_sample(spark):
    docs = create_docs_df(spark, [(0, generate_text(0))])
    ratings = create_df(spark, [(0, 3)], RATINGS_SCHEMA)
    with pytest.raises(ValueError, match=r"max_feature_values .* \[3\]"):
        fit_grade_model(docs, ratings, max_feature_values=10)


@pytest.mark.parametrize(("grades", "expected"), [([], 0), ([3, 3], 3)])
def test_predicts_constant_with_fewer_than_two_distinct_grades(spark, grades, expected):
    docs = create_docs_df(spark, [(0, generate_text(0)), (1, generate_text(1))])
    ratings = create_df(spark, enumerate(grades), RATINGS_SCHEMA)
    model = fit_grade_model(docs, ratings, max_feature_values=1_000)
    assert count_rows(grade_documents(docs, model, min_grade=1), "expected_grade") == {
        (expected,): 2
    }


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    graded_df = queries.document_grades(spark, sample_dir).where("held_out")
    labelled_df = graded_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = count_rows(labelled_df, "kept", "quality")
    assert confusion_matrix[False, 0] > confusion_matrix[True, 0]
    assert (
        confusion_matrix[True, 1] + confusion_matrix[False, 0]
        > 0.93 * confusion_matrix.total()
    )
