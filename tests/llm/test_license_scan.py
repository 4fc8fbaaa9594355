"""Test exact license matches against SQL, and fuzzy matches against brute-force edit distance."""

import random

import pytest

from orderloom.llm.license_scan import (
    Notice,
    document_licenses,
    scan_licenses,
    summarise_licenses,
)
from orderloom.specs import load_sql
from tests.llm.corpus import connect_corpus_duckdb, generate_text
from tests.support import assert_matches_sql, get_physical_plan


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_matches(words, notice):
    spans = (
        (start, end)
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    )
    candidates = sorted(
        (edit_distance(" ".join(words[start:end]), notice.phrase), start, end)
        for start, end in spans
    )
    matched_positions = set()
    for edits, start, end in candidates:
        if edits <= notice.most_edits and matched_positions.isdisjoint(
            range(start, end)
        ):
            matched_positions.update(range(start, end))
            yield start, " ".join(words[start:end]), notice.label, edits


def test_base_match_positions_match_sql(spark, corpus):
    licenses_df = document_licenses(spark, corpus)
    base_df = licenses_df.drop("labels", "score", "spans")
    assert_matches_sql(
        base_df, connect_corpus_duckdb(corpus), load_sql("base_license_places")
    )
    for row in licenses_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert "Exchange" not in get_physical_plan(licenses_df)


def test_finds_all_notices_within_max_edit_distance(documents_of):
    rng = random.Random(2)
    notices = [Notice("a", "mit license", 1), Notice("b", "general public license", 3)]

    def generate_corrupted_notice():
        # Synthetic notices, deliberately corrupted for this test.
        text = rng.choice(notices).phrase
        for _ in range(rng.randint(0, 4)):
            position = rng.choice([0, len(text), rng.randrange(len(text))])
            inserted = rng.choice(["", " ", "e", "ß"])
            num_deleted = rng.randint(0, 1)
            text = text[:position] + inserted + text[position + num_deleted :]
        return text

    texts = [
        " ".join(
            f"{generate_corrupted_notice()} {'x' * (n % 3)} {generate_corrupted_notice()}".split()
        )
        for n in range(250)
    ]
    for row in scan_licenses(documents_of(enumerate(texts)), notices).collect():
        text = texts[row.doc_id]
        expected = sorted(
            match
            for notice in notices
            for match in brute_force_matches(text.split(), notice)
        )
        actual = [
            (m.word, text[m.start : m.end], m.label, m.edits) for m in row.matches
        ]
        assert sorted(actual) == expected


def test_spans_index_original_text_and_clean_text_has_no_matches(documents_of):
    text = "Größe 😀... (Apachee   Licence), all RIGHTS\nreserved."
    scanned_df = scan_licenses(documents_of([(1, text), (2, generate_text(1, 5000))]))
    licensed_row, clean_row = scanned_df.collect()
    spans = [text[match.start : match.end] for match in licensed_row.matches]
    assert (
        spans == ["Apachee   Licence", "all RIGHTS\nreserved"] and not clean_row.matches
    )
    summary = summarise_licenses(scanned_df).first()
    assert (summary.n_base, summary.base_labels, summary.labels) == (
        0,
        "",
        "apache,proprietary",
    )


@pytest.mark.parametrize("notices", [[], [Notice("x", "ab", 2)]])
def test_rejects_invalid_notices(documents_of, notices):
    with pytest.raises(ValueError):
        scan_licenses(documents_of([(1, "text")]), notices)
