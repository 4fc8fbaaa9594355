"""Test the label model against known accuracies, and the scorer against held-out labels."""

import numpy as np

from orderloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from orderloom.llm.quality_classifier import (
    document_quality_scores,
    score_quality,
    train_scorer,
)
from orderloom.llm.tables import read_documents
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows


def test_label_model_recovers_accuracies_from_votes():
    rng = np.random.default_rng(4)
    true_labels = np.where(rng.random(40_000) < 0.7, GOOD, BAD)[:, None]
    accuracies = np.array([0.95, 0.9, 0.8, 0.6, 0.55])
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True), ["flaw"] * 5)
    assert abs(model.shares[0] - 0.7) < 0.02
    assert np.allclose(model.accuracies, accuracies, atol=0.02)
    is_good = true_labels[:, 0] == GOOD
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


def test_held_out_predictions_match_labels(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    documents_df = read_documents(spark, sample)
    is_held_out = documents_df.doc_id.isin(list(labels))
    scored_df = score_quality(
        documents_df.filter(is_held_out),
        train_scorer(documents_df.filter(~is_held_out)),
    )
    kept_by_label = {
        q: [row.kept for row in scored_df.collect() if labels[row.doc_id] == q]
        for q in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.1


def test_all_rows_are_scored_and_blank_texts_score_zero(spark, corpus):
    rows = read_table_rows(corpus)
    scored_rows = document_quality_scores(spark, corpus).collect()
    blank_flags = [
        (row["doc_id"], not (row["text"] or "").encode().split()) for row in rows
    ]
    assert_same_rows([(row.doc_id, row.score == 0) for row in scored_rows], blank_flags)
    assert all(
        0 <= row.score <= 1 and row.kept == (row.score >= 0.5) for row in scored_rows
    )


def test_clean_corpus_is_retained_regardless_of_partitioning(documents_of):
    documents_df = documents_of((n, generate_text(n, 5 + n)) for n in range(300))
    weights = train_scorer(documents_df, training_documents=100)
    assert np.array_equal(
        weights, train_scorer(documents_df.repartition(3), training_documents=100)
    )
    assert score_quality(documents_df, weights).filter("NOT kept").isEmpty()
