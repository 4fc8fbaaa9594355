"""Test quality counts against SQL, quantile sketch accuracy, and adaptive thresholds."""

import random

import numpy as np
import pyarrow as pa

from orderloom.llm import quantiles
from orderloom.llm.quality_rules import apply_quality_rules, document_quality_rules
from orderloom.specs import load_sql
from tests.llm.corpus import connect_corpus_duckdb, generate_text, read_table_rows
from tests.support import assert_matches_sql, get_physical_plan, settings


def test_counts_and_base_rule_results_match_sql(spark, corpus):
    result_df = document_quality_rules(spark, corpus)
    counts_df = result_df.drop("kept", "failed_rules")
    assert_matches_sql(
        counts_df, connect_corpus_duckdb(corpus), load_sql("quality_counts")
    )
    assert all(
        row.kept is (not (row.base_failed or row.failed_rules))
        for row in result_df.collect()
    )
    assert "Python" not in get_physical_plan(result_df)


def test_keeps_clean_documents_and_drops_low_quality_ones(spark, sample):
    results_by_id = {
        row.doc_id: row for row in document_quality_rules(spark, sample).collect()
    }
    labels = [
        row
        for row in read_table_rows(sample, "labels")
        if results_by_id[row["doc_id"]].n_words >= 50
    ]
    kept_by_label = {
        q: [results_by_id[r["doc_id"]].kept for r in labels if r["quality"] == q]
        for q in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    rng = random.Random(1)
    samples = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(1700)]
    samples_df = spark.createDataFrame(
        pa.table({"part": [n % 7 for n in range(2000)], "x": samples})
    )
    sketches_df = quantiles.sketch(samples_df, ["part"], "x")
    merged_df = quantiles.merge(sketches_df.selectExpr("*", "1 AS one"), ["one"])
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantiles.quantiles(merged_df, ["one"], **probabilities).first()
    assert estimates["count"] == 2000
    for name, probability in probabilities.items():
        exact = np.quantile(samples, probability, method="inverted_cdf")
        assert abs(estimates[name] - exact) <= quantiles.RELATIVE_ERROR * (
            exact + quantiles.RESOLUTION
        )


def test_thresholds_are_per_source_with_language_fallback(spark, documents_of):
    def generate_table_text(seed):
        return generate_text(seed).replace(" ", "| ")

    rows = [(n, generate_text(n), "en", "news") for n in range(200)]
    rows += [(n, generate_table_text(n), "en", None) for n in range(200, 260)]
    rows += [(n, generate_table_text(n), "de", "wiki") for n in range(300, 360)]
    rows += [
        (900, generate_table_text(0), "en", "news"),
        (901, generate_table_text(0), "en", None),
    ]
    rows += [
        (902, generate_table_text(0), "en", "rare"),
        (903, generate_table_text(0), "de", "rare"),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dropped_rows = (
            apply_quality_rules(documents_of(rows)).filter("NOT kept").collect()
        )
    assert {row.doc_id: row.failed_rules for row in dropped_rows} == {
        900: "symbols",
        902: "symbols",
    }
