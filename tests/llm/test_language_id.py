"""Test phrase parsing against a naive substring search, and predictions on held-out texts."""

import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.language_id import (
    document_languages,
    filter_by_language,
    detect_language,
    train_language_models,
    predict_with_holdout,
)
from orderloom.llm.suffix_automaton import (
    as_lanes,
    phrase_starts,
    build_suffix_automaton,
)
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows, values


def is_held_out(doc_id):
    return doc_id is not None and crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("seed", range(6))
def test_phrase_starts_match_greedy_longest_substring_search(seed):
    rng = random.Random(seed)
    sample = bytes(rng.choices(b"abc", k=10 ** (seed % 4))) + b"a" * 7
    # A long run of one byte stops parses that start at different offsets from synchronising.
    text = bytes(rng.choices(b"aaabbbcccd", k=3000)) + b"a" * 5000 + sample * 2
    expected, phrase = [], b""
    for byte in (text[i : i + 1] for i in range(len(text))):
        extends_phrase = bool(phrase) and phrase + byte in sample
        phrase = phrase + byte if extends_phrase else byte
        expected.append(int(not extends_phrase))
    actual = phrase_starts(
        as_lanes(np.frombuffer(text, np.uint8)), build_suffix_automaton(sample)
    )
    assert actual[: len(text)].tolist() == expected


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    rows = read_table_rows(corpus)
    predictions = document_languages(spark, corpus).collect()
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred != "und") for row in predictions],
        [
            (doc_id, is_held_out(doc_id), any(map(str.isalpha, text)))
            for doc_id, text in texts
        ],
    )
    known_languages = {"und", *(row["lang"] for row in rows if row["lang"])}
    assert all(
        row.lang_pred in known_languages and 0 <= row.score <= 1 for row in predictions
    )


def test_predicts_language_of_held_out_texts(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample)}
    held_out = document_languages(spark, sample).filter("held_out").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98


def test_held_out_rows_are_excluded_from_training(documents_of):
    rows = [
        (n, generate_text(n), "secret" if is_held_out(n) else None) for n in range(20)
    ]
    predictions_df = predict_with_holdout(documents_of(rows))
    assert set(values(predictions_df, "lang_pred", "score")) == {("und", 0)}


def test_detection_uses_full_text_and_tolerates_class_imbalance(documents_of):
    rows = [(n, generate_text(n, 300), "en") for n in range(50)]
    rows += [(50, generate_text(0, 150, "de"), "de"), (51, "a", "x")]
    models = train_language_models(documents_of(rows))
    texts = [
        generate_text("new", 30, "de"),
        generate_text("new"),
        generate_text(1, 2000) + generate_text(2, 9000, "de"),
    ]
    predictions_df = documents_of(enumerate(texts)).select(
        detect_language("text", models)["lang_pred"]
    )
    assert [row[0] for row in predictions_df.collect()] == ["de", "en", "de"]


def test_duplicate_texts_do_not_change_language_model(documents_of):
    distinct_rows = [(n, generate_text(n, 10)) for n in range(10)]
    baseline_model, model_with_duplicates = (
        train_language_models(
            documents_of(
                [*distinct_rows, *[(99, generate_text("copied", 10))] * copies]
            )
        )[0]
        for copies in (1, 200)
    )
    assert np.array_equal(baseline_model.edges, model_with_duplicates.edges)


def test_languages_share_model_size_budget(documents_of):
    documents_df = documents_of(
        (n, generate_text(n, 300), f"dialect {n}") for n in range(500)
    )
    models = train_language_models(documents_df, model_bytes=2**22)
    assert len(models) == 500
    assert 2**20 < sum(model.edges.nbytes for model in models) <= 2**22


def test_filter_drops_ambiguous_texts_and_unselected_languages(documents_of):
    same_text_rows = [(1, generate_text(1), lang) for lang in "cab"]
    models = train_language_models(
        documents_of([*same_text_rows, (2, generate_text(2, 300, "ru"), "ru")])
    )
    documents_df = documents_of(
        [
            (1, generate_text(3)),
            (2, generate_text(4, 20, "ru").upper()),
            (3, "42"),
            (4, None),
        ]
    )
    tied_prediction = documents_df.select(
        detect_language(F.col("text"), models)
    ).first()[0]
    assert tied_prediction == ("a", pytest.approx(1 / 3))
    assert values(filter_by_language(documents_df, models), "doc_id") == [(2,)]
    assert values(
        filter_by_language(documents_df, models, ["a"], least_score=0), "doc_id"
    ) == [(1,)]
