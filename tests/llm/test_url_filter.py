"""Test URL rules against SQL, and the boosted trees on held-out URLs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.boosting import (
    BoostingOptions,
    bin_features,
    probability,
    train_trees,
)
from orderloom.llm.tables import read_pages
from orderloom.llm.url_filter import (
    entropy,
    filter_urls,
    label_by_host_words,
    page_url_verdicts,
    train_url_model,
)
from orderloom.session import create_small_dataframe
from orderloom.specs import load_sql
from tests.llm.corpus import connect_corpus_duckdb
from tests.support import assert_matches_sql, get_physical_plan, settings


def test_rules_match_sql_and_model_classifies_unmatched_urls(spark, corpus):
    verdicts_df = page_url_verdicts(spark, corpus)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    sql = load_sql("url_rule_verdicts")
    assert_matches_sql(
        rule_verdicts_df.drop("block_score"), connect_corpus_duckdb(corpus), sql
    )
    for row in verdicts_df.filter("rule IS NULL").collect():
        assert row.verdict == ("block" if row.block_score > 0.5 else "allow")
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


def test_spam_label_requires_whole_word_match_in_host(spark):
    # Synthetic URLs.
    expected = {
        "http://Big-CASINO24.test/": "block",
        "http://ads.news.test": "block",
        "http://roads.test/": "allow",
        "http://news.test/casino?ads": "allow",
        "casino.test": "allow",
        None: "allow",
    }
    pages_df = create_small_dataframe(spark, [(url,) for url in expected], "url string")
    assert dict(label_by_host_words(pages_df).collect()) == expected
    assert set(dict(label_by_host_words(pages_df, []).collect()).values()) == {"allow"}


def test_model_blocks_held_out_spam_and_allows_other_pages(spark, sample):
    pages_df = read_pages(spark, sample)
    labels = dict(label_by_host_words(pages_df).collect())
    model = train_url_model(label_by_host_words(pages_df.filter("page_id % 3 > 0")))
    verdicts_df = filter_urls(pages_df.filter("page_id % 3 = 0"), model, rules=[]).join(
        pages_df, "page_id"
    )
    verdicts = verdicts_df.select("url", "verdict").collect()
    for label in ("allow", "block"):
        assert (
            np.mean(
                [
                    predicted == label
                    for url, predicted in verdicts
                    if labels[url] == label
                ]
            )
            >= 0.95
        )


def test_classifies_unseen_urls_by_structure_and_suffix(spark):
    rng = random.Random(7)

    def generate_labelled_url(page_id):
        # Synthetic URLs: benign, spam identifiable by structure, or spam identifiable only by suffix.
        name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 9)))
        variant = page_id % 4
        if variant == 0:
            return (
                f"http://{name}{rng.getrandbits(30)}.good.test/go?a=1&b={name}&c=3",
                "block",
            )
        suffix, verdict = ("evil", "block") if variant == 1 else ("good", "allow")
        return f"http://{name}.{suffix}.test/" + f"{name}/" * rng.randint(0, 3), verdict

    rows = [(page_id, *generate_labelled_url(page_id)) for page_id in range(1200)]
    pages_df = create_small_dataframe(
        spark, rows, "page_id bigint, url string, verdict string"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        model = train_url_model(pages_df.filter("page_id < 800"))
        predictions = filter_urls(
            pages_df.filter("page_id >= 800"), model, rules=[]
        ).collect()
    assert len(predictions) == 400
    assert np.mean([row.verdict == rows[row.page_id][2] for row in predictions]) >= 0.99


def test_boosting_corrects_errors_of_first_stump(spark):
    x, y = F.col("id") % 20, F.col("id") / 20 % 20
    train_df = spark.range(4000).select(
        bin_features(x, y), ((x > 14) | (y < 5)).alias("label")
    )
    trees = train_trees(train_df, BoostingOptions(trees=6, depth=1))
    assert trees == train_trees(
        train_df.repartition(3), BoostingOptions(trees=6, depth=1)
    )
    assert {tree.splits for tree in trees[1:]} == {((0, 14),), ((1, 4),)}
    misclassified = [
        (probability(ensemble) > 0.5) != F.col("label")
        for ensemble in (trees[:2], trees)
    ]
    stump_errors, ensemble_errors = train_df.agg(
        *map(F.count_if, misclassified)
    ).first()
    assert stump_errors > 0 == ensemble_errors


def test_entropy_is_computed_over_characters(spark):
    entropy_df = spark.range(1).select(
        *(entropy(F.lit(text)) for text in ("", "aaa", "aab😀", "abcd"))
    )
    assert list(entropy_df.first()) == pytest.approx([0, 0, 1.5, 2])
