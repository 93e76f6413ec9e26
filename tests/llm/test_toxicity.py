"""The insults and their obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from listinglens.llm import characters, queries, toxicity
from listinglens.llm.tables import read_table
from listinglens.llm.toxicity import fit_toxicity_model, score_toxicity
from listinglens.llm.toxicity_features import (
    ABUSE_WORD_LISTS,
    SECOND_PERSON_WORDS,
    FeatureExtractor,
    Lexicon,
)
from tests.llm.corpus import (
    count_rows,
    create_docs_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.trees import build_reference_predictor

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INVENTED_SLURS = ["zorp", "blegh", "snarf", "gruxx"]


def example(number):
    """Return a deterministic (text, label) pair.

    One fifth of the examples are toxic and contain slurs that are not in any word list.
    Another fifth are uppercase, and about half of those are labelled toxic.
    """
    rng = random.Random(number)
    text = generate_text(number, words=40)
    if number % 5 == 0:
        return f"{text} {' '.join(rng.sample(INVENTED_SLURS, 2))}", 1
    return (text.upper(), int(rng.random() < 0.5)) if number % 5 == 1 else (text, 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(2_000)))
    docs_df = create_docs_df(spark, [*enumerate(texts), (-1, None)])
    labels = create_df(
        spark, [*enumerate(labels), (-1, 0), (None, 1), (2, None)], LABELS_SCHEMA
    )
    return fit_toxicity_model(*map(with_clashing_columns, (docs_df, labels)))


def test_features_match_hand_computed_values():
    extractor = FeatureExtractor(
        ABUSE_WORD_LISTS, Lexicon({"zorp": [4.0], "meh": [2.0]}, 1)
    )
    features = extractor.features(
        "YOU id1ot zorp!! sooo x y z aa bb cc dd stupid meh f*ck gg"
    )
    totals = {name: float(np.squeeze(value)) * 16 for name, value in features.items()}
    assert (features["words"], features["listed_words"]) == (16, 2)
    assert (totals["insult_density"], totals["threat_density"]) == (2, 0)
    assert (totals["learned_density"], totals["log_odds_density"]) == (2, 6)
    assert (totals["second_person_density"], totals["aimed_density"]) == (1, 2)
    assert (totals["exclamation_rate"], totals["masked_letter_rate"]) == (2, 2)
    assert (totals["stretched_letter_rate"], totals["spelled_out_rate"]) == (1, 1)
    assert not np.any(extractor.vectors(""))


def reference_features(text, log_odds_by_word):
    words = re.findall(
        "[a-z0-9]+", text.lower().translate(str.maketrans("013457", "oieast"))
    )
    is_listed = [
        any(word in entries for entries in ABUSE_WORD_LISTS.values()) for word in words
    ]
    log_odds = [log_odds_by_word.get(word, 0) for word in words]
    is_strong = [x >= 3 for x in log_odds]
    is_second_person = [word in SECOND_PERSON_WORDS for word in words]
    near_second_person = [
        any(is_second_person[max(i - 5, 0) : i + 6]) for i in range(len(words))
    ]
    single_char_mask = "".join("x" if len(word) == 1 else "-" for word in words)

    def match_rate(pattern, string=text):
        return len(re.findall(f"(?={pattern})", string)) / len(words)

    return [
        *(
            np.mean([word in entries for word in words])
            for entries in ABUSE_WORD_LISTS.values()
        ),
        *(sum(is_listed), np.mean(is_listed), np.mean(np.array(log_odds) > 0)),
        *(
            sum(is_strong),
            np.mean(is_strong),
            np.mean(log_odds),
            np.mean(is_second_person),
        ),
        np.mean(np.logical_or(is_listed, is_strong) & near_second_person),
        sum(map(str.isupper, text)) / sum(map(str.isalpha, text)),
        *map(
            match_rate,
            ("[!?]", r"[^\w\s]", "[A-Za-z][0-9*@$#!][A-Za-z]", r"([A-Za-z])\1\1"),
        ),
        *(match_rate("xxx", single_char_mask), len(words)),
    ]


@pytest.mark.parametrize("segment_chars", [1, 2, 5, characters.SEGMENT_CHARS])
def test_features_match_reference_regardless_of_segment_size(
    monkeypatch, segment_chars
):
    monkeypatch.setattr(characters, "SEGMENT_CHARS", segment_chars)
    log_odds_by_word = {"zorp": 4.0, "meh": 2.0, "idiot": 5.0}
    rng = random.Random(1)
    extractor = FeatureExtractor(
        ABUSE_WORD_LISTS,
        Lexicon({word: [log_odds] for word, log_odds in log_odds_by_word.items()}, 1),
    )
    vocabulary = [
        *"YOU id1ot Zorp!! sooo x y z kill? meh f*ck damn,".split(),
        *generate_text(1, 9).split(),
    ]
    for _ in range(10):
        text = " ".join(rng.choices(vocabulary, k=40))
        assert extractor.vectors(text) == [
            pytest.approx(reference_features(text, log_odds_by_word))
        ]


def test_lexicon_entries_are_matched_or_rejected():
    word_lists = {"insult": ["笨蛋", "Zorp off", "z" * 60], "threat": ["ZORP 0FF"]}
    features = FeatureExtractor(word_lists, Lexicon({}, 1)).features(
        f"你是笨蛋 zorp-off {'z' * 60} 蛋笨 zorp"
    )
    assert (features["insult_density"], features["threat_density"]) == (3 / 10, 1 / 10)
    with pytest.raises(ValueError, match="no word"):
        Lexicon({"!!": [1.0]}, 1)


def test_learns_unsegmented_and_very_long_insults(spark):
    def make_text(number):
        """Return text with both characters of the insult, in matching order only if toxic."""
        filler = "".join(random.Random(number).choices("天地山水日月人口手木", k=30))
        phrase = ["笨蛋", "蛋笨", f"蛋笨{'zorp' * 15}", f"蛋笨{'kako' * 15}"][
            number % 4
        ]
        return filler[:15] + phrase + filler[15:]

    docs_df = create_docs_df(spark, [(n, make_text(n)) for n in range(500)])
    labels_df = create_df(spark, [(n, 1 - n % 2) for n in range(400)], LABELS_SCHEMA)
    scored_df = score_toxicity(
        docs_df.where("doc_id >= 400"), fit_toxicity_model(docs_df, labels_df)
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0) for row in scored_df.collect()
    )
    with pytest.raises(ValueError, match="max_learned_words"):
        fit_toxicity_model(docs_df, labels_df, max_learned_words=1)


def test_scores_match_reference_predictor_and_isotonic_regression(spark, model):
    # Label two thirds of the slur examples as non-toxic so that the highest raw scores
    # violate monotonicity.
    relabelled_rows = (
        (example(n)[0], example(n)[1] * (n % 15 not in (0, 5)))
        for n in range(5_000, 5_500)
    )
    held_out_df = create_df(spark, relabelled_rows, "text STRING, label INT")
    calibration = toxicity._fit_calibration(score_toxicity(held_out_df, model))
    rows = score_toxicity(
        held_out_df, replace(model, calibration=calibration)
    ).collect()
    predict_proba = build_reference_predictor(model.trees)
    labels_by_score = defaultdict(list)
    for row in rows:
        assert row.raw_score == pytest.approx(
            predict_proba(*model.describer.vectors(row.text))
        )
        labels_by_score[row.raw_score].append(row.label)

    pools = []
    for raw_score in sorted(labels_by_score):
        scores, labels = [raw_score], labels_by_score[raw_score]
        while pools and np.mean(pools[-1][1]) > np.mean(labels):
            scores, labels = (
                previous + current
                for previous, current in zip(pools.pop(), (scores, labels))
            )
        pools.append((scores, labels))
    assert 2 < len(pools) < len(labels_by_score)
    calibrated = {
        raw_score: np.mean(labels) for scores, labels in pools for raw_score in scores
    }
    assert [row.score for row in rows] == pytest.approx(
        [calibrated[row.raw_score] for row in rows]
    )


def test_long_text_is_not_truncated():
    features = FeatureExtractor(ABUSE_WORD_LISTS, Lexicon({}, 1)).features(
        f"{generate_text(1, 100_000)} idiot"
    )
    assert (features["words"], features["listed_words"]) == (100_001, 1)


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    docs_df = create_docs_df(spark, [(n, example(n)[0]) for n in range(5_000, 5_500)])
    scored_pdf = score_toxicity(docs_df, model).toPandas().sort_values("raw_score")
    mean_scores = scored_pdf.groupby(np.minimum(scored_pdf.doc_id % 5, 2)).score.mean()
    assert list(mean_scores) == pytest.approx([1, 0.5, 0], abs=0.12)
    assert scored_pdf.score.is_monotonic_increasing


def test_scores_edge_case_rows(spark, model):
    docs_df = with_clashing_columns(create_docs_df(spark, make_edge_case_rows()))
    scored_df = score_toxicity(docs_df, model)
    assert count_rows(scored_df.where("score BETWEEN 0 AND 1"), "features") == {
        ("extra",): 10
    }
    [(empty_score,)] = count_rows(scored_df.where("doc_id IN (1, 2, 3)"), "score")
    assert empty_score < 0.3
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0] * 20, 0), ([1] * 20, 1)])
def test_score_is_constant_for_empty_or_single_class_training_data(
    spark, labels, score
):
    docs_df = create_docs_df(spark, [(n, generate_text(n)) for n in range(20)])
    model = fit_toxicity_model(
        docs_df, create_df(spark, enumerate(labels), LABELS_SCHEMA)
    )
    assert count_rows(score_toxicity(docs_df, model), "score") == {(score,): 20}


def test_held_out_accuracy_on_larger_sample(spark, sample_dir):
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored_df = queries.toxicity_scores(spark, sample_dir).where("held_out")
    labelled_df = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
    confusion_matrix = count_rows(labelled_df, "predicted", "toxic")
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
