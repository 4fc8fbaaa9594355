"""A weakly supervised quality classifier that needs no labelled text.

Overlapping labelling functions vote on every document, and their accuracies are estimated from the
vote pattern counts. The resulting probabilistic labels train a linear scorer over hashed features,
which also scores texts on which the functions abstain. Only the training sample is shuffled.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import to_utf8_list, map_texts, sanitise_text
from orderloom.llm.expressions import WORD_CHARACTER, hash_uniform
from orderloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from orderloom.llm.tables import read_documents
from orderloom.operators.ranking import top_n_per_group

# ASCII character classes. All other bytes map to class 0, lowercase letters.
CHAR_CLASSES = {
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".!?",
    "pause": ",;:'\"()-/",
    "markup": "#$%&*+<=>@[\\]^_`{|}~",
}
SMALL, CAPITAL, DIGIT, SPACE, STOP, PAUSE, MARKUP = range(len(CHAR_CLASSES) + 1)
BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            index
            for index, chars in enumerate(CHAR_CLASSES.values(), 1)
            if chr(byte) in chars
        ),
        SMALL,
    )
    for byte in range(256)
)
SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»…。！？')

BUCKETS = 2**16
SHAPE_BUCKETS = np.array(
    [crc32(b"shape %d" % shape) % BUCKETS for shape in range(8**3)]
)
TRAINING_DOCUMENTS = 16_000
SHARD_DOCUMENTS = 1_000
EPOCHS = 5
LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that detects a ``flaw`` by thresholding a signal: low is good, high is bad."""

    flaw: str
    signal: str
    good_up_to: float
    bad_from: float
    least_words: int = 1

    def vote(self, profile: TextFeatures) -> int:
        """Vote good or bad; abstain if the text is too short or falls between the thresholds."""
        if profile.n_words < self.least_words:
            return ABSTAIN
        value = profile.signals[self.signal]
        return (
            GOOD
            if value <= self.good_up_to
            else BAD if value >= self.bad_from else ABSTAIN
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("noise", "markup_per_word", 0.02, 0.15, least_words=3),
    LabellingFunction("noise", "words_without_letters", 0.05, 0.25, least_words=3),
    LabellingFunction("noise", "punctuation_runs", 0.02, 0.20, least_words=3),
    LabellingFunction("noise", "non_letters", 0.08, 0.25, least_words=10),
    LabellingFunction("noise", "capitals", 0.08, 0.25, least_words=10),
    LabellingFunction("filler", "commonest_word", 0.15, 0.30, least_words=20),
    LabellingFunction("filler", "monotony", 0.12, 0.25, least_words=20),
    LabellingFunction("filler", "stutter", 0.05, 0.25, least_words=10),
    LabellingFunction("filler", "duplicate_lines", 0.10, 0.45),
    LabellingFunction("filler", "unfinished_lines", 0.25, 0.75, least_words=10),
)


class TextFeatures:
    """A text's word counts, character-class trigrams and signals, used to label and score it."""

    def __init__(self, utf8: bytes) -> None:
        tokens = utf8.lower().split()
        self.words = Counter(tokens)
        self.n_words = len(tokens)
        classes = np.frombuffer(
            (b" %b " % utf8).translate(BYTE_TO_CHAR_CLASS), np.uint8
        ).astype(np.int16)
        # Count each character-class trigram.
        self.shapes = np.bincount(
            classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:], minlength=8**3
        )

        bigrams = self.shapes.reshape(8, 8, 8).sum(axis=2)
        unigrams = bigrams.sum(axis=0).tolist()
        n_words = max(self.n_words, 1)
        n_letters = unigrams[SMALL] + unigrams[CAPITAL]
        lines = list(filter(None, map(bytes.strip, utf8.split(b"\n")))) or [b""]
        n_terminated = sum(line.endswith(SENTENCE_ENDS) for line in lines)
        self.signals = {
            "markup_per_word": unigrams[MARKUP] / n_words,
            "words_without_letters": 1
            - (bigrams[SPACE, SMALL] + bigrams[SPACE, CAPITAL]) / n_words,
            "punctuation_runs": (bigrams[STOP, STOP] + bigrams[MARKUP, MARKUP])
            / n_words,
            "non_letters": 1 - n_letters / max(len(utf8) - unigrams[SPACE], 1),
            "capitals": unigrams[CAPITAL] / max(n_letters, 1),
            "commonest_word": max(self.words.values(), default=0) / n_words,
            "monotony": 1 - math.log1p(len(self.words)) / math.log1p(n_words),
            "stutter": sum(map(operator.eq, tokens, tokens[1:])) / n_words,
            "duplicate_lines": 1 - len(set(lines)) / len(lines),
            "unfinished_lines": 1 - n_terminated / len(lines),
        }

    def votes(self) -> list[int]:
        """Return the vote of each function in ``LABELLING_FUNCTIONS``."""
        return [lf.vote(self) for lf in LABELLING_FUNCTIONS]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return hash buckets and values, weighting words, trigrams and binned signals equally."""
        signal_bins = [
            f"{name} {min(int(value * 10), 10)}" for name, value in self.signals.items()
        ]
        feature_names = [*self.words, b"always on", *map(str.encode, signal_bins)]
        hashes = np.fromiter(map(crc32, feature_names), np.int64, len(feature_names))
        trigram_ids = np.flatnonzero(self.shapes)
        frequencies = (
            np.fromiter(self.words.values(), float, len(self.words)) / self.n_words,
            np.full(len(signal_bins) + 1, 1 / (len(signal_bins) + 1)),
            self.shapes[trigram_ids] / self.shapes.sum(),
        )
        buckets = np.concatenate([hashes % BUCKETS, SHAPE_BUCKETS[trigram_ids]])
        return buckets, np.sqrt(np.concatenate(frequencies))


def fit_label_model(documents: DataFrame) -> tuple[LabelModel, int]:
    """Fit the label model on all documents and return it with the document count.

    Tasks emit only a count per vote pattern, and there are at most ``3 ** n`` patterns for ``n``
    labelling functions.
    """

    def vote_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [TextFeatures(text).votes() for text in to_utf8_list(texts)],
            pa.list_(pa.int8()),
        )

    doc_votes = documents.select(
        map_texts("text", vote_batch, "array<tinyint>").alias("votes")
    )
    patterns = sorted(doc_votes.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns]).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([count for _, count in patterns], np.int64)
    return LabelModel.fit(votes, counts, [lf.flaw for lf in LABELLING_FUNCTIONS]), int(
        counts.sum()
    )


def _sigmoid(log_odds: float) -> float:
    return 0.5 + 0.5 * math.tanh(0.5 * log_odds)


def _fit_shard(texts: pa.ChunkedArray, label_model: LabelModel) -> np.ndarray:
    """Fit a logistic regression to the posterior labels using stochastic gradient descent."""
    examples = [
        (*profile.features(), *label_model.posterior(np.array([profile.votes()])))
        for profile in map(TextFeatures, to_utf8_list(texts))
    ]
    weights = np.zeros(BUCKETS)
    # Small shards run more epochs so that every shard gets the same number of steps.
    num_steps = EPOCHS * SHARD_DOCUMENTS
    for step in range(num_steps):
        buckets, values, label = examples[step % len(examples)]
        error = label - _sigmoid(weights[buckets] @ values)
        np.add.at(
            weights, buckets, LEARNING_RATE * (1 - step / num_steps) * error * values
        )
    return weights


def train_scorer(
    documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS
) -> np.ndarray:
    """Train the scorer and return one weight per hash bucket.

    The label model is fitted on all documents. The scorer is trained on a hash-based sample of about
    ``training_documents``: shards of at most ``SHARD_DOCUMENTS`` are fitted in parallel and their
    weights are averaged. If there is no text, all weights are zero.
    """
    texts = documents.select("doc_id", "text").filter(
        F.col("text").rlike(WORD_CHARACTER)
    )
    model, num_documents = fit_label_model(texts)
    num_shards = max(
        math.ceil(min(num_documents, training_documents) / SHARD_DOCUMENTS), 1
    )
    rate = min(training_documents / max(num_documents, 1), 1.0)
    sample = texts.withColumn("lot", hash_uniform("doc_id", "text") / rate).filter(
        F.col("lot") < 1
    )
    sharded = sample.select(
        F.floor(F.col("lot") * num_shards).alias("shard"),
        "lot",
        sanitise_text("text").alias("text"),
    )

    def fit(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"weights": [_fit_shard(shard.sort_by("lot")["text"], model).tobytes()]}
        )

    capped = top_n_per_group(sharded, ["shard"], ["lot"], SHARD_DOCUMENTS)
    fitted = sorted(
        capped.groupBy("shard").applyInArrow(fit, "weights binary").collect()
    )
    return np.mean(
        [np.frombuffer(row.weights) for row in fitted] or [np.zeros(BUCKETS)], axis=0
    )


def score_quality(
    documents: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Return a ``score`` from 0 to 1 and a ``kept`` flag for each row of ``documents``.

    The ``threshold`` is inclusive. Null, empty or blank texts score 0. Duplicate rows are preserved
    and get the same score. Empty input returns no rows.
    """

    def score_text(profile: TextFeatures) -> float:
        if not profile.n_words:
            return 0.0
        buckets, values = profile.features()
        return _sigmoid(weights[buckets] @ values)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [score_text(TextFeatures(text)) for text in to_utf8_list(texts)],
            pa.float64(),
        )

    scored = documents.select(
        "doc_id", map_texts("text", score_batch, "double").alias("score")
    )
    return scored.withColumn("kept", F.col("score") >= threshold)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained on the labelling functions' weighted votes."""
    documents = read_documents(spark, data_dir)
    return score_quality(documents, train_scorer(documents))
