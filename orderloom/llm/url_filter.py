"""URL-based page filtering, using only built-in Spark functions.

Matching rules take precedence. All other URLs are classified by gradient-boosted trees trained on
lexical features of labelled URLs. Only the page id and URL columns are read.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.boosting import (
    BINS,
    BoostingOptions,
    Tree,
    bin_features,
    probability,
    train_trees,
)
from orderloom.llm.expressions import bind
from orderloom.llm.tables import read_pages
from orderloom.operators.joins import materialize_lookup
from orderloom.session import checkpoint_frame

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Host suffix lengths, in DNS labels, for which statistics are computed.
SUFFIX_LABELS = (1, 2, 3)
FOLDS = 5
# Pseudo-count that smooths each suffix's block rate towards a prior of 0.5.
PRIOR_URLS = 10


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate adult, gambling, drug, advertising and piracy sites.
SPAM_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("ads", "adserver", "payday", "spam"),
    *("keygen", "warez"),
)


@dataclass(frozen=True)
class UrlModel:
    """Trained trees plus per-fold counts of labelled and blocked URLs for each host ``suffix``."""

    trees: Sequence[Tree]
    suffixes: DataFrame


def _with_url_parts(urls: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``; both are empty if the URL has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    return urls.withColumns(
        {
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each page's ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    Ties go to the first rule listed. ``rule`` and ``verdict`` are null if no rule matches.
    """

    def match_rule(rule: Rule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        decision = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), decision)

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    urls = _with_url_parts(pages.select("page_id", "url"))
    outcomes_df = urls.withColumn(
        "outcome", F.coalesce(*map(match_rule, sorted_rules), no_match)
    )
    return outcomes_df.select(*urls.columns, "outcome.*")


def label_by_host_words(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl, blocking hosts with any of ``spam_words``.

    Only whole words match; all other URLs, including nulls, are allowed. The keywords are not model
    features, so the trees learn from URL structure and host suffix statistics instead.
    """
    keywords = F.lit(list(spam_words)).cast("array<string>")
    is_spam = F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    verdict = F.when(is_spam, BLOCK).otherwise(ALLOW)
    return _with_url_parts(pages.select("url")).select("url", verdict.alias("verdict"))


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def compute_entropy(value: Column) -> Column:
        chars = F.array_remove(F.array_distinct(F.split(value, "")), "")
        probs = F.transform(
            chars, lambda c: 1 - F.length(F.replace(value, c)) / F.length(value)
        )
        return F.aggregate(probs, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))

    return bind(text, compute_entropy)


def _suffix(labels: int) -> Column:
    """Return the host's last ``labels`` DNS labels, prefixed with that count."""
    return F.concat(F.lit(f"{labels}:"), F.substring_index("host", ".", -labels))


def _fold() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int")


def _with_features(urls: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add the binned features (``bins``) that the trees split on.

    Suffix statistics are computed out of fold. This prevents target leakage, so they are equally
    reliable for training URLs and unseen ones.
    """

    def count_matches(part: Column | str, pattern: str) -> Column:
        return F.regexp_count(part, F.lit(pattern))

    def digit_ratio(part: Column | str) -> Column:
        return F.try_divide(count_matches(part, "[0-9]"), F.length(part))

    def sum_out_of_fold(name: str) -> Column:
        total = sum(F.col(name)[fold] for fold in range(FOLDS))
        return F.coalesce(total - F.col(name)[_fold()], F.lit(0))

    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    features = [
        *(F.log2(F.length(part) + 1) * 6 for part in (url, "host", "path", query)),
        count_matches("path", "/[^/]"),
        count_matches("host", r"\."),
        count_matches("host", "-"),
        count_matches(query, "[^&]+"),
        *(digit_ratio(part) * BINS for part in (url, "host")),
        entropy(url) * 8,
    ]
    joined_df = urls
    for labels in SUFFIX_LABELS:
        key, seen, blocked = (f"{name}_{labels}" for name in suffix_stats.columns)
        stats_df = suffix_stats.toDF(key, seen, blocked)
        joined_df = joined_df.withColumn(key, _suffix(labels)).join(
            stats_df, key, "left"
        )
        rate = (sum_out_of_fold(blocked) + PRIOR_URLS / 2) / (
            sum_out_of_fold(seen) + PRIOR_URLS
        )
        features += [rate * 16, F.log2(sum_out_of_fold(seen) + 1)]
    return joined_df.select(*urls.columns, bin_features(*features))


def train_url_model(
    labelled: DataFrame, options: BoostingOptions = BoostingOptions()
) -> UrlModel:
    """Train on every ``url`` whose ``verdict`` is allow or block; other rows are ignored."""
    valid_df = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
    label = (F.col("verdict") == BLOCK).alias("label")
    urls = checkpoint_frame(_with_url_parts(valid_df.select("url", label)))
    exploded_suffix = F.explode(F.array(*map(_suffix, SUFFIX_LABELS))).alias("suffix")
    fold_filters = [F.col("fold") == fold for fold in range(FOLDS)]
    suffix_stats = materialize_lookup(
        urls.select(exploded_suffix, _fold().alias("fold"), "label")
        .groupBy("suffix")
        .agg(
            F.array(*map(F.count_if, fold_filters)).alias("seen"),
            F.array(
                *(F.count_if(cond & F.col("label")) for cond in fold_filters)
            ).alias("blocked"),
        )
    )
    return UrlModel(
        train_trees(_with_features(urls, suffix_stats), options), suffix_stats
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    A page with no matching rule is blocked if its score exceeds ``threshold``. A model trained on
    no examples scores 0.5, so it blocks nothing by default. Null URLs are treated as empty strings.
    Duplicate rows are preserved; empty input gives an empty result.
    """
    features_df = _with_features(apply_rules(pages, rules), model.suffixes)
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        features_df.withColumn("block_score", probability(model.trees))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
        .select("page_id", "host", "path", "rule", "verdict", "block_score")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page's URL with a model trained on weak labels from hostname keywords.

    Rules are not used as labels, since blocking one path implies nothing about the rest of a site.
    """
    pages = read_pages(spark, data_dir)
    return filter_urls(pages, train_url_model(label_by_host_words(pages)))
