"""Normalisation of names, addresses and emails. The warehouse load itself never normalises text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin transliteration of Russian and accented letters: one-to-one mappings, then other lengths.
TRANSLITERATION_SOURCE = "абвгдеёзийклмнопрстуфхыэ" + "àáâãäåçèéêëìíîïñòóôõöøùúûüý"
TRANSLITERATION_TARGET = "abvgdeeziiklmnoprstufhye" + "aaaaaaceeeeiiiinoooooouuuuy"
TRANSLITERATION_REPLACEMENTS = {
    "ж": "zh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ь": "",
    "ю": "yu",
    "я": "ya",
    "ß": "ss",
}


def normalise_text(column: str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def normalise_words(column: str) -> Column:
    """Transliterate text to lowercase, single-spaced Latin words, or null if there are no words.

    Scripts other than Latin and Russian are not transliterated.
    """
    text = F.translate(F.lower(column), TRANSLITERATION_SOURCE, TRANSLITERATION_TARGET)
    for letter, replacement in TRANSLITERATION_REPLACEMENTS.items():
        text = F.replace(text, F.lit(letter), F.lit(replacement))
    text = F.regexp_replace(text, r"\p{InCombiningDiacriticalMarks}", "")
    return F.nullif(
        F.trim(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit("")
    )


def one_edit_signatures(column: str, *blocking_columns: str) -> Column:
    """Return an array of hash signatures for matching strings within edit distance 1.

    Two such strings share a signature if their ``blocking_columns`` are equal. Each signature
    hashes the string with a wildcard substituted or inserted at one position, so the number of
    distinct strings per pattern is bounded by the alphabet size.
    """

    def hash_wildcard_patterns(width: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.length(column) - width),
            lambda pos: F.xxhash64(
                *blocking_columns,
                F.left(column, pos),
                F.substr(column, pos + (width + 1)),
            ),
        )

    return F.concat(hash_wildcard_patterns(0), hash_wildcard_patterns(1))
