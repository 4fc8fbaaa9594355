"""Fuzzy matching of short license notices, tolerating typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, at least one of which must match
exactly. One Aho-Corasick pass finds all seeds, and only the few spans around them are verified by
bounded edit distance. Texts are normalised by lowercasing A-Z and collapsing each run of
non-alphanumeric ASCII characters to one space. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderloom.llm.batches import to_utf8_list, map_texts
from orderloom.llm.tables import read_documents

WORD = regex.compile("[0-9A-Za-z\x80-\U0010ffff]+")
NORMALISATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
SCAN_TYPE = (
    "struct<n_words: bigint, matches: array<struct<"
    "word: bigint, start: bigint, end: bigint, label: string, phrase: string, edits: int>>>"
)


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, and the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    most_edits: int = 0


# The names of the three most common licenses. NOTICES adds other licenses and wordings.
BASE_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mit", "spdx license identifier mit"),
    Notice("apache", "spdx license identifier apache", 1),
    Notice("gpl", "spdx license identifier gpl"),
    Notice("gpl", "gnu gpl"),
    Notice("lgpl", "lesser general public license", 2),
    Notice("agpl", "affero general public license", 2),
    Notice("mpl", "mozilla public license", 2),
    Notice("epl", "eclipse public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by 3 0"),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by", "creative commons attribution 4 0", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc0", "cc0 1 0"),
    Notice("public-domain", "released into the public domain", 3),
    Notice("proprietary", "all rights reserved", 2),
)


def _normalise_text(utf8: bytes) -> str:
    """Normalise text to space-separated words, with one leading and one trailing space."""
    return b" ".join([b"", *utf8.translate(NORMALISATION_TABLE).split(), b""]).decode()


class _Scanner:
    """Match notices using an Aho-Corasick seed automaton and fuzzy regex patterns."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self.notices = notices
        self.patterns = []
        seed_index = defaultdict(list)
        for notice_idx, notice in enumerate(notices):
            phrase, n_seeds = (
                _normalise_text(notice.phrase.encode()).strip(" "),
                notice.most_edits + 1,
            )
            if len(phrase) < n_seeds:
                raise ValueError(f"{notice} is too short for so many edits")
            pattern = f"(?:{regex.escape(phrase)})"
            self.patterns.append(
                [regex.compile(f"{pattern}{{e<={k}}}") for k in range(n_seeds)]
            )
            offsets = [len(phrase) * i // n_seeds for i in range(n_seeds + 1)]
            for start, end in zip(offsets, offsets[1:]):
                seed_index[phrase[start:end]].append(
                    (notice_idx, end, len(phrase) - end)
                )
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(seed, occurrences)
        self.seeds.make_automaton()

    def _candidates(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield word-aligned spans around each seed match that are about the notice's length."""

        def find_nearby_spaces(position: int, radius: int) -> list[int]:
            window = range(
                max(position - radius, 0), min(position + radius + 1, len(text))
            )
            return [i for i in window if text[i] == " "]

        for seed_end, occurrences in self.seeds.iter(text):
            for notice_idx, prefix_len, suffix_len in occurrences:
                max_edits = self.notices[notice_idx].most_edits
                starts = find_nearby_spaces(seed_end - prefix_len, max_edits)
                ends = find_nearby_spaces(seed_end + suffix_len + 1, max_edits)
                yield from (
                    (a + 1, b, notice_idx) for a, b in product(starts, ends) if a < b
                )

    def _verified(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield each match's edit distance and its first word, last word and notice indices."""
        word_idx, offset = -1, 0
        for start, end, notice_idx in sorted(set(self._candidates(text))):
            span = text[start:end]
            for edits, pattern in enumerate(self.patterns[notice_idx]):
                if pattern.fullmatch(span):
                    word_idx = word_idx + text.count(" ", offset, start)
                    offset = start
                    yield edits, word_idx, word_idx + span.count(" "), notice_idx
                    break

    def scan(self, utf8: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and matches, keeping the best where a notice's matches overlap."""
        text = _normalise_text(utf8)
        verified = sorted(self._verified(text))
        spans = (
            [word.span() for word in WORD.finditer(utf8.decode())] if verified else []
        )
        matches, covered_words = [], set()
        for edits, first_word, last_word, notice_idx in verified:
            match_words = {
                (notice_idx, word) for word in range(first_word, last_word + 1)
            }
            if covered_words.isdisjoint(match_words):
                covered_words |= match_words
                notice = self.notices[notice_idx]
                position = (first_word, spans[first_word][0], spans[last_word][1])
                matches.append((*position, notice.label, notice.phrase, edits))
        return text.count(" ") - 1, sorted(matches)


def scan_licenses(
    documents: DataFrame, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Return ``n_words`` and the license ``matches``, in text order, for each row of ``documents``.

    Each match has the index of its first ``word``, its ``start`` and ``end`` code point offsets in
    the original text (all zero-based), the notice's ``label`` and ``phrase``, and its ``edits``.
    Overlapping matches of a notice are resolved by fewest edits, then earliest position. Null or
    empty text has no words or matches. Duplicate rows are preserved, and empty input returns no
    rows.
    """
    if not _Scanner(notices).patterns:
        raise ValueError("Name at least one notice to look for")
    arrow_type = to_arrow_type(DataType.fromDDL(SCAN_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_Scanner(notices).scan, to_utf8_list(texts))), arrow_type
        )

    scanned_df = documents.select(
        "doc_id", map_texts("text", scan_batch, SCAN_TYPE).alias("scan")
    )
    return scanned_df.select("doc_id", "scan.*")


def summarise_licenses(scanned_df: DataFrame) -> DataFrame:
    """Summarise each document with exact base-notice match positions, all labels and a ``score``.

    The score is the highest similarity (1 - edits / phrase length), or 0 if there are no matches.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(base_phrases)
    )
    similarities = F.transform(
        "matches", lambda m: 1 - m["edits"] / F.length(m["phrase"])
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        F.to_json("matches").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their positions."""
    return summarise_licenses(scan_licenses(read_documents(spark, data_dir)))
