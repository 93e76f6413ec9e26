"""All URLs are synthetic test data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from listinglens.llm import queries
from listinglens.llm.definitions import URL_RULE_MATCHES
from listinglens.llm.sampling import lot
from listinglens.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    entropy,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.llm.corpus import (
    count_rows,
    create_df,
    generate_text,
    count_duckdb_rows,
    with_clashing_columns,
    write_tables,
)
from tests.llm.trees import build_reference_predictor

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"
EXPECTED_URL_PARTS = {
    "https://WWW.Example.com/en/1?x=/y": (
        "www.example.com",
        "/en/1",
        "www.example.com/en/",
    ),
    "http://a.example.com/en/#top": ("a.example.com", "/en/", "example.com/en/"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "x://net/es/\nmore://com/": ("net", "/es/\nmore://com/", "net/es/"),
    "http://example.com?/en/": ("example.com", "", None),
    "http://ÉA.example.com:80/en/": ("Éa.example.com:80", "/en/", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def labelled_url(number):
    """Return a deterministic (url, blocked) pair.

    One third of the URLs are blocked and look auto-generated. Another sixth are blocked
    but differ from the allowed URLs only by domain.
    """
    rng = random.Random(number)
    site, page = generate_text(number, words=2).split()
    if number % 3 == 0:
        return (
            f"http://{rng.getrandbits(40):x}-{site}.example/{page}?a={number}&b=1&c=2",
            True,
        )
    domain = "shady" if number % 6 == 1 else "handy"
    return f"http://{site}.{domain}.example/{page}", domain == "shady"


@pytest.fixture(scope="module")
def model(spark):
    rows_with_nulls = [(None, True), ("http://x.example/", None)]
    labelled_df = create_df(
        spark, [*map(labelled_url, range(900)), *rows_with_nulls], LABELLED_SCHEMA
    )
    return fit_url_model(with_clashing_columns(labelled_df), max_examples=600)


def test_longest_matching_rule_takes_precedence(spark):
    matches_df = apply_rules(
        create_df(spark, zip(EXPECTED_URL_PARTS), "url STRING"), queries.URL_RULES
    )
    assert {
        row.url: (row.host, row.path, row.rule) for row in matches_df.collect()
    } == EXPECTED_URL_PARTS


def test_rule_order_breaks_length_ties(spark):
    rules = [UrlRule(BLOCK, "a.example", "/"), UrlRule(ALLOW, "example", "/b/")]
    pages_df = create_df(spark, [["http://a.example/b/"]], "url STRING")
    assert apply_rules(pages_df, rules).first().verdict == BLOCK
    assert apply_rules(pages_df, rules[::-1]).first().verdict == ALLOW


def test_features_match_hand_computed_values(spark):
    pages_df = apply_rules(
        create_df(spark, [["h://a-1.b/c/d%20.html?x=1&y#z?&"]], "url STRING"), []
    )
    features = pages_df.withColumns(lexical_features()).first()
    assert (features.host_depth, features.path_depth, features.parameters) == (2, 2, 2)
    assert (features.host_hyphens, features.escapes, features.extension_length) == (
        1,
        1,
        4,
    )
    assert features.host_digit_ratio == 0.2
    texts_df = create_df(spark, zip(["", "aaaa", "abab", "a😀a\n"]), "text STRING")
    assert [bits for (bits,) in texts_df.select(entropy(F.col("text"))).collect()] == [
        0,
        0,
        1,
        1.5,
    ]


def test_classifies_unseen_urls_by_lexical_and_suffix_features(spark, model):
    classified_df = classify_urls(
        create_df(spark, map(labelled_url, range(1_000, 1_300)), LABELLED_SCHEMA), model
    )
    assert (
        classified_df.filter((F.col("verdict") == BLOCK) != F.col("blocked")).count()
        <= 3
    )


def test_rule_overrides_model_prediction(spark, model):
    pages_df = create_df(spark, [labelled_url(3)], LABELLED_SCHEMA)
    row = classify_urls(pages_df, model, [UrlRule(ALLOW, "example", "/")]).first()
    assert row.block_probability > 0.5 and row.verdict == ALLOW


def test_classifies_all_edge_case_urls(spark, model):
    urls = [*EXPECTED_URL_PARTS, None, "http://long.example/" + "ab" * 100_000]
    classified_df = classify_urls(
        with_clashing_columns(create_df(spark, zip(urls), "url STRING")), model
    )
    assert count_rows(classified_df.filter("verdict IS NOT NULL"), "features") == {
        ("extra",): len(urls)
    }
    assert classify_urls(classified_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("numbers", "verdict"), [([], ALLOW), (range(0, 90, 3), BLOCK)]
)
def test_verdict_is_constant_for_empty_or_single_class_training_data(
    spark, numbers, verdict
):
    model = fit_url_model(create_df(spark, map(labelled_url, numbers), LABELLED_SCHEMA))
    assert (
        classify_urls(create_df(spark, [labelled_url(2)], LABELLED_SCHEMA), model)
        .first()
        .verdict
        == verdict
    )


def test_query_matches_sql_definition(spark, sample_dir, tmp_path):
    urls = [
        *EXPECTED_URL_PARTS,
        *(url for (url,) in count_duckdb_rows(sample_dir, "SELECT url FROM pages")),
    ]
    data_dir = write_tables(tmp_path, pages=enumerate(urls))
    classified_df = queries.url_verdicts(spark, data_dir).drop("block_probability")
    rule_verdicts_df = classified_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert count_rows(rule_verdicts_df) == count_duckdb_rows(data_dir, URL_RULE_MATCHES)


def reference_features(url):
    _, host, path, query, _ = urlsplit(url)

    def count_parts(text, separators):
        return len(list(filter(None, re.split(separators, text))))

    def shannon_entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    file_name = path.rpartition("/")[2]
    return [
        *map(len, (url, host, path, query)),
        *(count_parts(host, "[.]"), count_parts(path, "/"), count_parts(query, "[&;]")),
        *(host.count("-"), url.count("%"), len(file_name.partition(".")[2])),
        *(sum(map(str.isdigit, text)) / len(text) for text in (url, host)),
        *map(shannon_entropy, (url, host)),
    ]


def reference_suffixes(url):
    _, host, path, _, _ = urlsplit(url)
    tld, domain, subdomain = (
        tuple(host.split(".")[-num_labels:]) for num_labels in (1, 2, 3)
    )
    path_prefix = path.split("/")[1]
    return list(enumerate([path_prefix, tld, domain, (domain, path_prefix), subdomain]))


def test_probabilities_match_reference_predictor_on_reference_features(spark):
    rng = random.Random(1)
    noisy_labels = {
        url: blocked ^ (rng.random() < 0.2)
        for url, blocked in map(labelled_url, range(300))
    }
    labelled_df = create_df(spark, noisy_labels.items(), LABELLED_SCHEMA)
    model = fit_url_model(labelled_df)
    target_encoding_rows = labelled_df.filter(lot("url", seed=1) < 0.4).collect()
    total_counts = Counter(
        suffix for url, _ in target_encoding_rows for suffix in reference_suffixes(url)
    )
    blocked_counts = Counter(
        suffix
        for url, label in target_encoding_rows
        if label
        for suffix in reference_suffixes(url)
    )
    prior = sum(label for _, label in target_encoding_rows) / len(target_encoding_rows)

    predict_proba = build_reference_predictor(model.trees)
    urls = [
        labelled_url(n)[0] + ["", "/a%20b.html"][n % 2] for n in range(1_000, 1_100)
    ]
    classified_df = classify_urls(create_df(spark, zip(urls), "url STRING"), model)
    rows = classified_df.withColumn(
        "lexical", F.array(*lexical_features().values())
    ).collect()
    for row in rows:
        assert row.lexical == pytest.approx(reference_features(row.url))
        features = list(row.lexical)
        for suffix in reference_suffixes(row.url):
            features += [
                total_counts[suffix],
                (blocked_counts[suffix] + 5 * prior) / (total_counts[suffix] + 5),
            ]
        assert row.block_probability == pytest.approx(predict_proba(features))
    assert len({row.block_probability for row in rows}) > 20


def test_query_falls_back_to_model_when_no_rule_matches(spark, tmp_path):
    def random_path_and_query(number):
        return f"{random.Random(number).getrandbits(90):x}?a={number}&b=1&c=2"

    blocked_urls = [
        f"http://{generate_text(n, 1)}.example.com/en/{random_path_and_query(n)}"
        for n in range(150)
    ]
    allowed_urls = [
        f"http://www.example.com/en/{generate_text(n, 1)}" for n in range(150)
    ]
    allowed_urls += [
        f"http://{generate_text(n, 1)}.{generate_text(n + 1, 1)}.com/{generate_text(n + 2, 1)}"
        for n in range(150)
    ]
    unmatched_urls = [
        f"http://ka.example.org/en/{random_path_and_query(999)}",
        "http://ka.example.org/en/kako",
    ]
    pages = enumerate([*unmatched_urls, *blocked_urls, *allowed_urls])
    classified_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages)
    ).filter("rule IS NULL")
    assert dict(classified_df.select("page_id", "verdict").collect()) == {
        0: BLOCK,
        1: ALLOW,
    }


def test_classifies_unseen_host_by_path_prefix(spark, tmp_path):
    sections = ["com/en", "com/de", "net/es", "org/en", "org/de"]
    pages = [
        (n, f"http://{generate_text(n, 1)}.example.{sections[n % 5]}/{n}")
        for n in range(2_000)
    ]
    classified_df = queries.url_verdicts(
        spark, write_tables(tmp_path, pages=pages)
    ).filter("rule IS NULL")
    verdict_counts = count_rows(classified_df.selectExpr("left(path, 3)", "verdict"))
    assert verdict_counts == {("/en", BLOCK): 400, ("/de", ALLOW): 400}
