"""Corpus table readers and helpers for filtering documents to an operator's selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.ranking import top_n_per_group


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def _text_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash")
    )


def with_text_keys(documents: DataFrame) -> DataFrame:
    """Return each ``text`` with ``doc_id`` replaced by a composite key of its id and text hash.

    The keys distinguish texts even when ids are null or duplicated. They sort by id, nulls last.
    """
    return documents.select(_text_key().alias("doc_id"), "text")


def select_documents(documents: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one full row of ``documents`` per key in ``selected_keys``, using a single shuffle.

    Keys must come from ``with_text_keys``. Rows with the same id and text are deduplicated, keeping
    the one whose other columns sort first when cast to a string.
    """
    # Cast up front: an implicit cast in the join would stop the window reusing its partitioning.
    join_key = _text_key().cast(selected_keys.schema["doc_id"].dataType)
    keyed_df = documents.select(join_key.alias("doc_id"), F.struct("*").alias("row"))
    tiebreaker = F.col("row").dropFields("text").cast("string")
    matched_df = keyed_df.join(selected_keys.select("doc_id"), "doc_id", "semi")
    return top_n_per_group(matched_df, ["doc_id"], [tiebreaker], 1).select("row.*")
