"""Near-duplicate detection using SimHash fingerprints and Hamming-distance search in BK-trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. They are sharded so
that every near-duplicate pair shares a shard, and each shard gets a tree of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from orderloom.llm import bk_trees
from orderloom.llm.batches import (
    unflatten_lists,
    to_utf8_list,
    flatten_lists,
    map_texts,
)
from orderloom.llm.tables import select_documents, with_text_keys, read_documents
from orderloom.operators.graphs import connected_components
from orderloom.operators.joins import (
    prepare_skewed_lookup,
    materialize_lookup,
    union_all,
)
from orderloom.session import checkpoint_frame

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
MAX_TREE_NODES = 1024
SHARD_KEY = ["mask", "bits"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in over half of its XXH64 shingle hashes.

    Shingles are word n-grams, joined by spaces with A-Z lowercased; duplicates count. A text shorter
    than ``shingle_words`` is one shingle. A null text or one without words has fingerprint zero.
    """

    def compute_simhash(utf8: bytes) -> bytes:
        words = utf8.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = b"".join(
            map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(compute_simhash, to_utf8_list(texts)))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return map_texts(text, fingerprint_batch, "bigint")


def _finer_masks(mask: Column, radius: int) -> Column:
    """Return ``radius + 1`` masks, each extending ``mask`` with a disjoint set of its unset bits."""
    bits = F.expr("transform(sequence(0, 63), at -> shiftleft(1L, at))")
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(band: Column) -> Column:
        band_bits = F.filter(unset_bits, lambda _, i: i % (radius + 1) == band)
        return F.aggregate(band_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), extend_mask)


def shard_fingerprints(distinct: DataFrame, radius: int, tree_nodes: int) -> DataFrame:
    """Build shards of 2 to ``tree_nodes`` ``members`` so that every near-duplicate pair shares one.

    A shard holds the fingerprints that have the same ``bits`` under a ``mask``. Two that differ in
    at most ``radius`` bits match in at least one of ``radius + 1`` bands. Oversized shards are split
    recursively on their unmasked bits, which handles both large corpora and skewed fingerprints.
    """
    if tree_nodes < 2**radius:
        raise ValueError(
            f"A radius of {radius} needs trees of {2**radius} nodes or more"
        )
    zero_mask = F.lit(0).cast("bigint")
    masks = (
        distinct.sparkSession.range(0, 1, 1, 1)
        .select(_finer_masks(zero_mask, radius))
        .first()[0]
    )
    exploded_masks = F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in masks)))
    pending = distinct.select("fingerprint", exploded_masks.alias("mask"))
    completed = []
    while True:
        keyed = pending.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = keyed.groupBy(SHARD_KEY).count().filter(F.col("count") > tree_nodes)
        finer_masks = _finer_masks(F.col("mask"), radius).alias("finer")
        splits = materialize_lookup(oversized.select(*SHARD_KEY, finer_masks))
        if splits.isEmpty():
            break
        completed.append(keyed.join(splits, SHARD_KEY, "anti"))
        rekeyed = keyed.join(splits, SHARD_KEY).select(
            "fingerprint", F.explode("finer").alias("mask")
        )
        pending = checkpoint_frame(rekeyed.distinct())

    members = F.sort_array(F.collect_set("fingerprint")).alias("members")
    shards = (
        union_all([*completed, keyed])
        .repartition(*SHARD_KEY)
        .groupBy(SHARD_KEY)
        .agg(members)
    )
    return shards.filter(F.size("members") > 1)


def build_bk_trees(shards: DataFrame) -> DataFrame:
    """Build a BK-tree per shard, stored as the fingerprints of its ``nodes`` and their ``parents``."""

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["nodes"])
            parents = unflatten_lists(bk_trees.build_trees(values, offsets), offsets)
            yield batch.append_column("parents", parents)

    nodes = shards.select(*SHARD_KEY, F.col("members").alias("nodes"))
    return nodes.mapInArrow(
        build_partition_trees, f"{nodes.schema.toDDL()}, parents array<int>"
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Find the union-find roots of ``nodes``, compressing their paths in ``parents`` in place."""
    roots = parents[nodes]
    while np.any(parents[roots] != roots):
        roots = parents[nodes] = parents[roots]
    return roots


def near_duplicate_edges(shards: DataFrame, trees: DataFrame, radius: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting shard members to all tree nodes within ``radius``.

    The trees are broadcast if their measured size allows; otherwise each is shuffled only to the
    task with its shard. Each task merges matches incrementally using union-find, so it emits fewer
    edges than it has fingerprints, regardless of how many pairs match.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = flatten_lists(batch["nodes"])
            parents, _ = flatten_lists(batch["parents"])
            queries, query_offsets = flatten_lists(batch["members"])
            unique, inverse = np.unique(
                np.concatenate([values, queries]), return_inverse=True
            )
            union_find = np.arange(len(unique))
            matches = bk_trees.search(
                values, parents, offsets, queries, query_offsets, radius
            )
            for query_idx, node_idx in matches:
                a = inverse[len(values) + query_idx]
                b = inverse[node_idx]
                while len(a):
                    a = _find_roots(union_find, a)
                    b = _find_roots(union_find, b)
                    a, b = a[a != b], b[a != b]
                    np.minimum.at(union_find, np.maximum(a, b), np.minimum(a, b))
            roots = unique[_find_roots(union_find, np.arange(len(unique)))]
            yield pa.record_batch(
                [unique[roots != unique], roots[roots != unique]], ["a", "b"]
            )

    joined = shards.join(materialize_lookup(trees), SHARD_KEY).select(
        "members", "nodes", "parents"
    )
    return joined.mapInArrow(search_partition, "a bigint, b bigint").distinct()


def group_fingerprints(
    df: DataFrame, radius: int = MAX_HAMMING_DISTANCE, tree_nodes: int = MAX_TREE_NODES
) -> DataFrame:
    """Add ``component_id``, the smallest connected id, to each ``doc_id`` and ``fingerprint``."""
    df = checkpoint_frame(df.select("doc_id", "fingerprint"))
    distinct = checkpoint_frame(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    shards = checkpoint_frame(shard_fingerprints(distinct, radius, tree_nodes))
    components = connected_components(
        near_duplicate_edges(shards, build_bk_trees(shards), radius)
    )

    linked = checkpoint_frame(
        components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("reached"))
    labelled = linked.join(prepare_skewed_lookup(min_ids), "component").select(
        "fingerprint", "reached"
    )
    id_lookup = distinct.join(labelled, "fingerprint", "left").select(
        "fingerprint", F.coalesce("reached", "first_id").alias("component_id")
    )
    return df.join(prepare_skewed_lookup(id_lookup), "fingerprint").select(
        *df.columns, "component_id"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Documents match if their fingerprints differ in at most ``radius`` bits, and transitive matches
    form one connected component. Null and empty texts have fingerprint zero and match like any
    other. Null ids are ignored when choosing a component id. Duplicate rows are preserved. Empty
    input returns no rows.
    """
    hashed = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(hashed, radius)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to one full row per component, keeping the smallest id (nulls last).

    Dissimilar texts are kept even if their ids are equal or null. Ties are broken by text hash.
    """
    grouped = near_duplicates(with_text_keys(documents), shingle_words, radius)
    return select_documents(
        documents, grouped.filter(F.col("doc_id") == F.col("component_id"))
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal fingerprint and near-duplicate component."""
    hex_string = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_string
    )
