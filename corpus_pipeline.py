"""Training data pipeline: language filtering, exact and near deduplication, mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last return whole rows, so extra columns pass through regardless of their names. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import bpe, exact_dedup, language_id, mixing, simhash
from orderloom.llm.tables import read_documents
from orderloom.llm.vocabulary import Vocabulary
from orderloom.session import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on labelled rows, and drop null, letterless or ambiguous texts.

    Rows with a null ``lang`` are classified like any other. If no row has a label, no language is
    recognised.
    """
    return language_id.filter_by_language(docs, language_id.train_language_models(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ids and whitespace differences."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHashes within Hamming distance 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with cyclic source weights 5, 2, 1. Documents keep their id and appear 0-3 times."""
    return mixing.mix_documents(docs, mixing.cyclic_weights())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ids, token count, and digests of the ids and decoded text."""
    return bpe.with_digests(bpe.round_trip(docs, Vocabulary()))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
