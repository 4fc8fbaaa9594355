"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm import bk_trees
from orderloom.llm.simhash import (
    document_near_duplicates,
    drop_near_duplicates,
    group_fingerprints,
    shard_fingerprints,
)
from orderloom.session import create_small_dataframe
from tests.llm.corpus import generate_text, read_table_rows
from tests.support import assert_same_rows, settings


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = {value: {value} for _, value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= 3 and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    for doc_id, value in fingerprints:
        member_ids = (
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        )
        yield doc_id, value, min(member_ids, default=None)


def flip_random_bits(value, rng, count, among=63):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


def test_components_match_all_pairs_reference(spark, corpus):
    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_table_rows(corpus)
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in reference_components(fingerprints)
    ]
    assert_same_rows(document_near_duplicates(spark, corpus).collect(), expected)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    rng = random.Random(5)
    nodes = np.array(
        [flip_random_bits(-1, rng, 5, among=14) for _ in range(700)] + [0, -(2**63)]
    )
    probes = nodes ^ 1
    offsets = np.array([0, 1, 300, 702])
    parents = bk_trees.build_trees(nodes, offsets)
    batches = bk_trees.search(nodes, parents, offsets, probes, offsets, radius)
    actual = sorted(
        pair
        for probe_idx, node_idx in batches
        for pair in zip(probe_idx.tolist(), node_idx.tolist())
    )
    tree_ids = np.searchsorted(offsets, np.arange(702), side="right")
    is_match = (bk_trees.distance(probes[:, None], nodes) <= radius) & (
        tree_ids[:, None] == tree_ids
    )
    assert actual == list(map(tuple, np.argwhere(is_match).tolist()))


def test_splitting_oversized_shards_preserves_components(spark):
    rng = random.Random(6)
    # These fingerprints share every fourth bit, so they all start in the same shard.
    colliding = [rng.getrandbits(63) & 0x6EEEEEEEEEEEEEEE for _ in range(150)]
    near_duplicates = [
        value ^ 0b1110 << 4 * (n % 15) for n, value in enumerate(colliding[:60])
    ]
    cluster = [flip_random_bits(-12345, rng, 4, among=24) for _ in range(120)]
    chain = [(2 ** (3 * n) - 1) ^ 0x5A5A5A5A5A5A5A5A for n in range(12)]
    fingerprints = list(
        enumerate([*colliding, *near_duplicates, *cluster, *chain, *[cluster[0]] * 200])
    )
    fingerprints_df = create_small_dataframe(
        spark, fingerprints, "doc_id bigint, fingerprint bigint"
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        grouped_rows = group_fingerprints(fingerprints_df, tree_nodes=32).collect()
    assert_same_rows(grouped_rows, reference_components(fingerprints))
    shards_df = shard_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), 3, tree_nodes=32
    )
    assert shards_df.agg(F.max(F.size("members"))).first()[0] <= 32


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(documents_of):
    a, b, c, d = (generate_text(seed, 100 - seed).lower() for seed in range(4))
    rows = [(1, a), (2, a.upper()), (None, a), (2, b), (2, b.upper()), (2, b)]
    rows += [(None, c), (None, c.upper()), (None, d)]
    deduped_df = drop_near_duplicates(documents_of(rows)).select(
        "doc_id", F.lower("text")
    )
    assert_same_rows(deduped_df.collect(), [(1, a), (2, b), (None, c), (None, d)])
