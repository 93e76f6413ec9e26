"""URL filtering with allow/block rules, falling back to boosted trees over lexical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.boosting import BoostedTrees, fit_boosted_trees
from listinglens.llm.columns import (
    let,
    lower_ascii,
    named_struct,
    share,
    unique_column_name,
    with_struct_fields,
)
from listinglens.llm.sampling import bounded_sample, lot
from listinglens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Fraction of examples used to compute the suffix statistics. The trees are trained on the rest
# to prevent target leakage.
_STATISTICS_FRACTION = 0.4
# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_EXAMPLES = 5
# At inference the model is needed only for sites and sections without labels. This fraction of the
# training examples has its suffixes masked from some level on, so the trees learn to fall back to
# coarser ones.
_MASKED_FRACTION = 0.6


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    ``suffixes`` holds ``suffix, examples, blocked``, with at most five rows per training example.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path`` parsed from ``url``, and the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
    path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The
    longest matching rule takes precedence, with ties going to the first listed. If no rule matches,
    ``rule`` and ``verdict`` are null.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    url_parts = named_struct(
        host=lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH, 2),
    )
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(str(rule))):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = named_struct(rule=F.lit(str(rule)), verdict=F.lit(rule.verdict))
        best_match = F.when(matches, rule_struct).otherwise(best_match)
    return with_struct_fields(with_struct_fields(pages, url_parts), best_match)


def fit_url_model(labelled: DataFrame, *, max_examples: int = 50_000) -> UrlModel:
    """Fit a model on up to ``max_examples`` distinct pairs of ``url`` and boolean ``blocked``.

    Rows with a null in either column are skipped. If only one class is present, the model predicts
    it for every URL; with no examples it allows every URL.
    """
    pairs = labelled.select("url", F.col("blocked").cast("int").alias("label")).dropna()
    sample = materialize(
        apply_rules(bounded_sample(pairs, max_examples).distinct(), [])
    )
    in_stats_split = lot("url", seed=1) < _STATISTICS_FRACTION
    stats_df = sample.filter(in_stats_split)
    blocked_share = stats_df.agg(F.avg("label")).first()[0] or 0.0
    suffix = F.explode(F.array(*_suffix_hashes())).alias("suffix")
    suffix_stats = materialize(
        stats_df.select(suffix, "label")
        .groupBy("suffix")
        .agg(F.count("*").alias("examples"), F.sum("label").alias("blocked"))
    )
    n_unmasked = F.floor(lot("url", seed=2) / _MASKED_FRACTION * len(_suffix_hashes()))
    train_df = sample.filter(~in_stats_split)
    examples = _with_features(
        train_df, suffix_stats, blocked_share, "features", n_unmasked
    )
    return UrlModel(fit_boosted_trees(examples), suffix_stats, blocked_share)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Run :func:`apply_rules` and add the model's ``block_probability`` for every ``url``.

    URLs that match no rule are blocked if the probability is at least ``threshold``. A null URL is
    treated as empty. Rows are classified independently, without truncation or a shuffle. Duplicate
    rows get the same result, and empty input returns an empty result.
    """
    with_rules = apply_rules(pages, rules)
    features_col = unique_column_name(with_rules, "features")
    featurized = _with_features(
        with_rules, model.suffixes, model.blocked_share, features_col
    )
    scored = model.trees.with_probability(
        featurized, F.col(features_col), "block_probability"
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict)).drop(
        features_col
    )


def lexical_features() -> dict[str, Column]:
    """Return the lexical features derived from the ``url``, ``host`` and ``path`` columns."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "parameters": count_matches(query, r"[^&;]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "extension_length": F.length(F.regexp_extract(path, r"\.([^./]*+)\z", 1)),
        "url_digit_ratio": share(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": share(count_matches(host, "[0-9]"), F.length(host)),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
    }


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters in ``text``, in bits, or 0 if it is empty."""
    sorted_chars = F.array_join(
        F.sort_array(F.regexp_extract_all(text, F.lit("(?s)."), 0)), ""
    )
    runs = F.regexp_extract_all(sorted_chars, F.lit(r"(?s)(.)\1*+"), 0)
    probabilities = let(
        F.length(text),
        lambda total: F.transform(runs, lambda run: F.length(run) / total),
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))


def _suffix_hashes() -> list[Column]:
    """Hash the first path segment, the host suffixes and their combination, from coarse to fine."""
    tld, domain, subdomain = (
        F.substring_index("host", ".", -n_labels) for n_labels in (1, 2, 3)
    )
    first_segment = F.substring_index("path", "/", 2)
    suffixes = [first_segment, tld, domain, F.concat(domain, first_segment), subdomain]
    return [F.xxhash64(F.lit(level), suffix) for level, suffix in enumerate(suffixes)]


def _with_features(
    df: DataFrame,
    suffix_stats: DataFrame,
    prior: float,
    output_col: str,
    n_unmasked: Column | None = None,
) -> DataFrame:
    """Add the feature array ``output_col``, masking suffixes past ``n_unmasked`` if it is set."""
    features = list(lexical_features().values())
    temp_cols = []
    for level, suffix in enumerate(_suffix_hashes()):
        temp_cols.append(unique_column_name(df, "statistics"))
        stats = F.col(temp_cols[-1])
        lookup_df = F.broadcast(suffix_stats.select(F.struct("*").alias(temp_cols[-1])))
        join_key = suffix if n_unmasked is None else F.when(n_unmasked > level, suffix)
        df = df.join(lookup_df, join_key == stats.suffix, "left")
        n_examples = F.zeroifnull(stats.examples)
        n_blocked = F.zeroifnull(stats.blocked)
        features += [
            n_examples,
            (n_blocked + _PRIOR_EXAMPLES * prior) / (n_examples + _PRIOR_EXAMPLES),
        ]
    return df.withColumn(output_col, F.array(*features).cast("array<double>")).drop(
        *temp_cols
    )
