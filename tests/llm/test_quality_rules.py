from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from listinglens.llm import quality_rules, queries
from listinglens.llm.definitions import BASE_STATISTICS
from listinglens.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    apply_quality_rules,
    fit_sequential_covering,
    learn_quality_rules,
)
from listinglens.llm.tables import is_held_out, read_table
from listinglens.llm.text_statistics import with_statistics
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)


def test_statistics_match_hand_computed_values(spark):
    text = "a b c d\n \n#É1!\na b c d\n \nb c"
    assert with_statistics(create_docs_df(spark, [(1, text)])).drop(
        "doc_id", "text"
    ).first().asDict() == {
        "n_words": 11,
        "word_chars": 14,
        "n_symbols": 1,
        "n_capitals": 1,
        "n_digits": 1,
        "n_exclamations": 1,
        "n_lines": 4,
        "n_dup_lines": 1,
        "n_repeat_words": 8,
    }


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    rng = random.Random(1)
    random_rows = [(n, "".join(rng.choices("ab|  \n\r", k=n))) for n in range(300)]
    data_dir = write_tables(tmp_path, documents=make_edge_case_rows() + random_rows)
    result_df = queries.quality_rule_verdicts(spark, data_dir)
    assert count_rows(result_df.drop("kept", "rejected_by")) == count_duckdb_rows(
        data_dir, BASE_STATISTICS
    )
    assert result_df.filter("kept = base_failed").isEmpty()


@pytest.mark.parametrize("noise", [0, 0.05])
def test_sequential_covering_recovers_known_rules_without_overfitting(noise):
    def make_dataset(seed):
        features = dict(zip("xyz", np.random.default_rng(seed).random((3, 3_000))))
        return features, (features["x"] > 0.8) | (
            (features["y"] <= 0.3) & (features["z"] > 0.5)
        )

    features, is_bad = make_dataset(1)
    rules = fit_sequential_covering(
        features, is_bad ^ (np.random.default_rng(3).random(3_000) < noise), 3
    ).rules
    test_features, test_labels = make_dataset(2)
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.985
    assert sum(len(rule.conditions) for rule in rules) <= (12 if noise else 5)


def test_sequential_covering_learns_all_thirty_known_rules():
    matrix = np.random.default_rng(1).random((30, 6_000))
    features = {f"x{i}": column for i, column in enumerate(matrix)}
    is_bad = (matrix > 0.98).any(axis=0)
    rules = fit_sequential_covering(features, is_bad, 3).rules
    assert {rule.conditions[0].statistic for rule in rules} == set(features)
    assert (
        np.any([rule.holds(features) for rule in rules], axis=0) == is_bad
    ).mean() > 0.99


@pytest.mark.parametrize("seed", range(5))
def test_each_condition_matches_first_argmax_of_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    x, y, z = rng.integers(12, size=(3, 150))
    features = {"x": x, "y": y, "tied with x": x, "z": z}
    is_bad = x + y + rng.integers(6, size=150) > 14
    covered = np.ones(150, dtype=bool)

    def foil_gain(candidate):
        labels = is_bad[covered & candidate.holds(features)]
        return labels.sum() and labels.sum() * np.log2(
            labels.mean() / is_bad[covered].mean()
        )

    candidates = [
        Condition(*args) for args in product(features, ("<=", ">"), range(12))
    ]
    for condition in quality_rules._grow_rule(features, is_bad, covered).conditions:
        best = max(candidates, key=foil_gain)
        assert (condition.statistic, condition.comparison) == (
            best.statistic,
            best.comparison,
        )
        assert np.array_equal(
            covered & condition.holds(features), covered & best.holds(features)
        )
        covered = covered & condition.holds(features)
    assert is_bad[covered].all()


def test_threshold_ties_prefer_upper_bound_condition():
    x = np.arange(9)
    [condition] = quality_rules._grow_rule(
        {"x": x}, (x < 2) | (x > 6), x >= 0
    ).conditions
    assert str(condition) == "x <= 1.5"


def test_constant_feature_produces_no_rules():
    assert (
        fit_sequential_covering({"x": np.ones(30)}, np.arange(30) % 2 == 0, 3).rules
        == ()
    )


def test_reports_first_matching_rule_without_python_udf_or_shuffle(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", ">", 0.5), Condition("words", "<=", 100.0))
    )
    rules = DecisionList(
        (uppercase_rule, Rule((Condition("capital_share", ">", 0.1),)))
    )
    texts = [
        generate_text(1).upper(),
        generate_text(1, 200).upper(),
        generate_text(1),
        generate_text(1, 49),
        None,
    ]
    result_df = apply_quality_rules(
        with_clashing_columns(create_docs_df(spark, enumerate(texts))), rules
    )
    assert sorted(count_rows(result_df, "doc_id", "rejected_by", "kept")) == [
        (0, "capital_share > 0.5 AND words <= 100.0", False),
        (1, "capital_share > 0.1", False),
        (2, None, True),
        (3, None, False),
        (4, None, False),
    ]
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("qualities", [[], [0] * 9, [1] * 9, [None] * 9])
def test_learns_no_rules_without_both_classes(spark, qualities):
    labels = create_df(spark, enumerate(qualities), "doc_id BIGINT, quality INT")
    docs = create_docs_df(spark, [(n, generate_text(n, n)) for n in range(9)])
    assert learn_quality_rules(*map(with_clashing_columns, (docs, labels))).rules == ()


def test_sample_corpus_matches_reference_sql_and_held_out_labels(spark, sample_dir):
    result_df = queries.quality_rule_verdicts(spark, sample_dir)
    assert count_rows(result_df.drop("kept", "rejected_by")) == count_duckdb_rows(
        sample_dir, BASE_STATISTICS
    )
    held_out_df = result_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter(is_held_out())
    confusion_matrix = count_rows(
        held_out_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert (
        confusion_matrix[False, 0]
        and confusion_matrix[True, 1] + confusion_matrix[False, 0]
        > 0.95 * confusion_matrix.total()
    )
