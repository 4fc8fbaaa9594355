"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases found in a language's sample. A phrase costs
the bits of a pointer into that sample, so the total estimates cross entropy, and the lowest-cost
language is predicted. Automata are built on the executors, and prediction requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import flatten_utf8, map_texts, sanitise_text
from orderloom.llm.expressions import hash_uniform
from orderloom.llm.suffix_automaton import (
    as_lanes,
    phrase_starts,
    build_suffix_automaton,
)
from orderloom.llm.tables import read_documents
from orderloom.operators.joins import materialize_lookup
from orderloom.operators.ranking import top_n_per_group

UNDETERMINED = "und"
LETTER = r"\p{L}"
END_OF_TEXT, GAP = 0x00, 0x20
NORMALISATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else GAP for b in range(256)
)

SAMPLE_DOCUMENTS = 256
SAMPLE_BYTES = 2**16
# Cap the total size of the automata because they are serialised with the tasks.
MODEL_BYTES = 2**28
MODEL_BYTES_PER_SAMPLE_BYTE = 36
# Softmax temperature: the cost difference in bits that gives a likelihood ratio of e.
BITS_PER_LOG_ODDS = 16.0


@dataclass(frozen=True)
class LanguageModel:
    """A language's name, the suffix automaton of its training sample, and the sample length."""

    name: str
    edges: np.ndarray
    sample_bytes: int

    @property
    def phrase_bits(self) -> float:
        """The number of bits needed to encode a sample offset or a literal byte."""
        return float(np.log2(self.sample_bytes + 256))


def letter_stream(texts: pa.Array) -> np.ndarray:
    """Concatenate texts as lowercase bytes, with an ``END_OF_TEXT`` sentinel after each.

    Runs of non-letter ASCII characters are collapsed to a single space.
    """
    data, offsets = flatten_utf8(pc.utf8_lower(texts))
    normalised = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
    stream = np.insert(normalised, offsets[1:], END_OF_TEXT)
    is_space = stream == GAP
    return stream[np.append(True, ~(is_space[1:] & is_space[:-1]))]


def train_language_models(
    labelled_df: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    model_bytes: int = MODEL_BYTES,
) -> list[LanguageModel]:
    """Train a model for each non-null ``lang`` that has a ``text`` containing a letter.

    Samples up to ``sample_documents`` texts per language by hash and trains on up to
    ``sample_bytes`` of them. Texts are deduplicated and very long ones sorted last, so no single
    text dominates. If the automata could exceed ``model_bytes``, the byte limit is reduced equally
    for all languages.
    """
    valid_df = labelled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(LETTER)
    ).select(
        F.col("lang").cast("string"),
        "text",
        hash_uniform("doc_id", "text").alias("lot"),
    )
    sample_rate = F.greatest(sample_documents / F.count("*"), F.min("lot")).alias(
        "rate"
    )
    rates_df = materialize_lookup(valid_df.groupBy("lang").agg(sample_rate))
    max_sample_bytes = model_bytes // (
        MODEL_BYTES_PER_SAMPLE_BYTE * max(rates_df.count(), 1)
    )
    sample_bytes = max(min(sample_bytes, max_sample_bytes), 1)
    candidates_df = valid_df.join(rates_df, "lang").filter(
        F.col("lot") <= F.col("rate")
    )
    sample_df = top_n_per_group(
        candidates_df, ["lang"], ["lot"], sample_documents
    ).select(
        "lang",
        "lot",
        (F.octet_length("text") > sample_bytes // 16).alias("long"),
        F.substring(sanitise_text("text"), 1, sample_bytes).alias("text"),
    )

    def fit(group: pa.Table) -> pa.Table:
        texts = group.sort_by([("long", "ascending"), ("lot", "ascending")])["text"]
        stream = letter_stream(texts.unique().cast(pa.string()))[:sample_bytes]
        edges = build_suffix_automaton(np.maximum(stream, GAP).tobytes()).tobytes()
        return pa.table(
            {"lang": group["lang"][:1], "edges": [edges], "size": [len(stream)]}
        )

    models_df = sample_df.groupBy("lang").applyInArrow(
        fit, "lang string, edges binary, size bigint"
    )
    return [
        LanguageModel(name, np.frombuffer(edges, np.int32).reshape(-1, 3), size)
        for name, edges, size in sorted(models_df.collect())
    ]


def phrase_counts(texts: pa.Array, models: Sequence[LanguageModel]) -> np.ndarray:
    """Count the phrases in each full text, returning an array of shape (languages, texts)."""
    stream = letter_stream(texts)
    starts = np.append(0, np.flatnonzero(stream == END_OF_TEXT)[:-1] + 1)
    lanes = as_lanes(stream)
    parses = (phrase_starts(lanes, model.edges)[: len(stream)] for model in models)
    # Subtract the end-of-text sentinel, which is a separate phrase in every language.
    return np.array(
        [np.add.reduceat(parse, starts, dtype=np.int32) - 1 for parse in parses]
    )


def detect_language(text: Column | str, models: Sequence[LanguageModel]) -> Column:
    """Return a struct with the most likely language, ``lang_pred``, and a ``score`` from 0 to 1.

    The score is the predicted language's softmax probability, and ties go to the earlier model.
    Returns ``und`` with score 0 if the text is null or contains no letters, or if ``models`` is
    empty.
    """
    if not models:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    names = pa.array([model.name for model in models])
    phrase_bits = np.array([[model.phrase_bits] for model in models])

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = phrase_counts(texts, models) * phrase_bits
        score = 1 / np.exp((bits.min(axis=0) - bits) / BITS_PER_LOG_ODDS).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, LETTER)
        lang_pred = pc.if_else(
            has_letter, names.take(bits.argmin(axis=0)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [lang_pred, pc.if_else(has_letter, score, 0.0)], ["lang_pred", "score"]
        )

    return map_texts(text, predict_batch, "struct<lang_pred: string, score: double>")


def filter_by_language(
    documents: DataFrame,
    models: Sequence[LanguageModel],
    allowed_langs: Collection[str] | None = None,
    least_score: float = 0.5,
) -> DataFrame:
    """Keep full rows whose language is identified with a score of at least ``least_score``.

    If ``allowed_langs`` is given, only those languages are kept. The filter depends only on the
    text, so duplicate rows are all kept or all dropped.
    """
    prediction = detect_language("text", models)
    names = (
        [model.name for model in models]
        if allowed_langs is None
        else list(allowed_langs)
    )
    is_allowed = prediction["lang_pred"].isin(names) & (
        prediction["lang_pred"] != UNDETERMINED
    )
    return documents.filter(is_allowed & (prediction["score"] >= least_score))


def predict_with_holdout(documents: DataFrame) -> DataFrame:
    """Train on about 75% of the rows and predict for all; ``held_out`` marks the holdout set.

    Null ids go to the training set. Duplicate rows are preserved, and empty input returns no rows.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = detect_language(
        "text", train_language_models(documents.filter(~held_out))
    )
    result_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return result_df.select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a 25% holdout set for measuring accuracy."""
    return predict_with_holdout(read_documents(spark, data_dir))
