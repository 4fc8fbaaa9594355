"""Exact deduplication of texts that are identical after removing ASCII whitespace.

Duplicates are aggregated in three stages: per batch within a task, per digest and salt, and across
the representatives of the salted groups. Each stage compares full content, so the digest is only a
partition key. This limits skew: no task receives a text more than once per batch or salt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    unflatten_lists,
    to_utf8_list,
    iter_slices,
    sanitise_text,
)
from orderloom.llm.tables import select_documents, with_text_keys, read_documents
from orderloom.session import checkpoint_frame

WHITESPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SALT_BUCKETS = 1024
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _combine_locally(documents: DataFrame) -> DataFrame:
    """Group each batch by ``content``, returning ranked ``members`` and the top member's length."""

    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                ranked = batch[rows].sort_by(
                    [("length", "descending"), ("doc_id", "ascending")]
                )
                groups: dict[bytes, list[int]] = {}
                for row_idx, text in enumerate(to_utf8_list(ranked["text"])):
                    groups.setdefault(text.translate(None, WHITESPACE), []).append(
                        row_idx
                    )
                indices = pa.array(groups.values(), pa.list_(pa.int32()))
                members = unflatten_lists(
                    ranked["doc_id"].take(indices.values), indices.offsets
                )
                lengths = ranked["length"].take([group[0] for group in groups.values()])
                content = pa.array(groups.keys(), pa.binary())
                yield pa.record_batch(
                    [content, members, lengths], ["content", "members", "length"]
                )

    texts_df = documents.select("doc_id", sanitise_text("text").alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    return texts_df.withColumn("length", F.length("text")).mapInArrow(
        combine_batches, f"content binary, members array<{id_type}>, length int"
    )


def _combine_salted(local_df: DataFrame) -> DataFrame:
    """Return one row per document, with ``wins`` marking each salted group's representative.

    The representative carries the group's ``content`` and ``size``. ``variant`` disambiguates hash
    collisions, where different contents have the same digest and salt.
    """
    ordering = (F.desc("length"), F.col("members")[0].asc_nulls_last())
    window = Window.partitionBy("digest", "salt", "content").orderBy(*ordering)
    ranked_df = local_df.repartition("digest", "salt").select(
        "*",
        (F.row_number().over(window) == 1).alias("leads"),
        F.sum(F.size("members"))
        .over(window.rowsBetween(*UNBOUNDED_FRAME))
        .alias("size"),
    )
    variant = F.dense_rank().over(
        Window.partitionBy("digest", "salt").orderBy("content")
    )
    return (
        ranked_df.withColumn("variant", variant)
        .select("*", F.posexplode("members").alias("place", "doc_id"))
        .withColumn("wins", F.col("leads") & (F.col("place") == 0))
        .withColumn("content", F.when(F.col("wins"), F.col("content")))
        .drop("members", "leads", "place")
    )


def _combine_globally(salted_df: DataFrame) -> DataFrame:
    """Add the global ``keep_id`` and ``group_size`` to each salted group's representative.

    Other rows pass through, hash-partitioned by id, so the texts are read and stored only once.
    """
    shuffle_key = F.when(~F.col("wins"), F.xxhash64("doc_id", "salt"))
    ordering = (F.desc("length"), F.asc_nulls_last("doc_id"), "salt")
    window = Window.partitionBy("digest", "lane", "content").orderBy(*ordering)
    unbounded_window = window.rowsBetween(*UNBOUNDED_FRAME)
    result_columns = {
        "keep_id": F.first("doc_id").over(unbounded_window),
        "group_size": F.sum("size").over(unbounded_window),
        "kept": F.col("wins") & (F.row_number().over(window) == 1),
    }
    partitioned_df = salted_df.withColumn("lane", shuffle_key).repartition(
        "digest", "lane"
    )
    return partitioned_df.withColumns(result_columns).drop("content", "lane", "length")


def exact_duplicates(
    documents: DataFrame,
    salts: int = SALT_BUCKETS,
    digest: Callable[[Column], Column] = _sha256,
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row of ``documents``.

    Each duplicate group keeps the text with the most code points, breaking ties by smallest id with
    nulls last. Null, empty and blank texts are treated as equal. Identical rows all count towards
    ``group_size``, but only one row per group is ``kept``. Empty input returns no rows.
    """
    # Salt by partition id so a retried task routes rows the same way, regardless of batching.
    local_df = _combine_locally(documents).withColumns(
        {"digest": digest(F.col("content")), "salt": F.spark_partition_id() % salts}
    )
    global_df = checkpoint_frame(_combine_globally(_combine_salted(local_df)))

    keys = ["digest", "salt", "variant"]
    representatives_df = global_df.filter("wins")
    groups_df = representatives_df.filter(F.col("size") > 1).select(
        *keys, "keep_id", "group_size"
    )
    dupes_df = (
        global_df.filter(~F.col("wins"))
        .select(*keys, "doc_id", "kept")
        .join(groups_df, keys)
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "digest"]
    return representatives_df.select(columns).unionByName(dupes_df.select(columns))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate to exactly one full row per text, even when ids are null or duplicated."""
    return select_documents(
        documents, exact_duplicates(with_text_keys(documents)).filter("kept")
    )


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and duplicate group size for every document."""
    result_df = exact_duplicates(read_documents(spark, data_dir))
    return result_df.withColumnRenamed("digest", "text_sha256")
