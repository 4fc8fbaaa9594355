"""Tests for the reusable DataFrame operators, checked against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from orderloom.operators import graphs
from orderloom.operators.graphs import bipartite_rank, connected_components
from orderloom.operators.ids import assign_surrogate_ids
from orderloom.operators.joins import broadcast_if_small, materialize_lookup
from orderloom.operators.pairs import generate_candidate_pairs
from orderloom.operators.ranking import most_frequent, running_totals, top_n_per_group
from orderloom.session import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, settings, values

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_surrogate_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    df, last_id = spark.range(5000).toDF("key"), 2**40
    assigned = values(assign_surrogate_ids(df, "id", ["key"], last_id, lanes=7))
    ids = {surrogate_id for _, surrogate_id in assigned}
    assert len(ids) == 5000 and min(ids) > last_id
    assert (
        values(assign_surrogate_ids(df.repartition(3), "id", ["key"], last_id, lanes=7))
        == assigned
    )


def test_duplicate_rows_get_distinct_surrogate_ids(spark):
    df = create_small_dataframe(spark, [(None,)] * 3 + [("a",)] * 3, "key string")
    assert (
        assign_surrogate_ids(df, "id", ["key"], 0).select("id").distinct().count() == 6
    )


def test_most_frequent_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    items = [(1, None)] * 3 + [
        (1, "b"),
        (1, "a"),
        (2, "z"),
        (2, "z"),
        (2, "a"),
        (3, None),
    ]
    df = create_small_dataframe(spark, items, "owner bigint, item string")
    assert values(most_frequent(df, ["owner"], "item")) == [(1, "a"), (2, "z")]


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(1000).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], [F.desc("id")], places=2)
    assert values(top_df, "id", "place") == [(996, 2), (997, 2), (998, 1), (999, 1)]
    assert "Partial" in get_physical_plan(top_df)


def test_running_totals_accumulate_across_range_partitions(spark):
    amounts = random.Random(1).choices(range(-50, 50), k=2000)
    df = create_small_dataframe(
        spark, list(enumerate(amounts)), "id bigint, amount bigint"
    )
    with settings(spark, NO_PARTITION_COALESCING):
        cumulative_df, totals = running_totals(
            df, [F.desc("id")], so_far=F.col("amount")
        )
    expected = list(accumulate(reversed(amounts)))[::-1]
    assert values(cumulative_df, "id", "so_far") == list(enumerate(expected))
    assert totals == {"so_far": sum(amounts)}


@pytest.mark.parametrize(
    ("threshold", "count", "broadcast"),
    [("1kb", 64, True), ("1kb", 65, False), ("-1", 0, False)],
)
def test_ids_are_broadcast_only_within_threshold(spark, threshold, count, broadcast):
    ids_df = spark.range(10_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = spark.range(10_000).join(broadcast_if_small(ids_df, count), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (1000, False)])
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, length, broadcast):
    lookup_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5).alias("id"))
        .agg(F.lit("x" * length))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        joined_df = spark.range(10_000).join(materialize_lookup(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


def test_tiling_generates_all_candidate_pairs_per_block(spark):
    blocks = {0: range(30), 1: [28, 29, 40], 2: [50]}
    rows = [(block, item) for block, items in blocks.items() for item in items]
    pairs_df = generate_candidate_pairs(
        create_small_dataframe(spark, rows, "block int, item int"), "item", tile_size=4
    )
    assert values(pairs_df) == sorted(
        {p for items in blocks.values() for p in combinations(items, 2)}
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    hub_edges = [(500, spoke) for spoke in range(501, 600)]
    cyclic_edges = [(700, 701), (701, 700), (800, 800)]
    edges_df = create_small_dataframe(
        spark, [*zip(chain, chain[1:]), *hub_edges, *cyclic_edges], "a bigint, b bigint"
    )
    members = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {700, 701},
        set(range(500, 600)),
        set(chain),
    ]


@pytest.mark.parametrize(
    ("iterations", "partition_size"), [(3, 4), (6, 1000)], ids=["hub", "even"]
)
def test_bipartite_rank_matches_power_iteration(
    spark, monkeypatch, iterations, partition_size
):
    monkeypatch.setattr(graphs, "LEAST_LINKS_PER_PARTITION", partition_size)
    rng = random.Random(1)
    weights = Counter(
        (rng.choice([0, rng.randrange(9)]), rng.randrange(30)) for _ in range(150)
    )
    neighbours = defaultdict(dict)
    for (seller, buyer), weight in weights.items():
        neighbours["seller", seller]["buyer", buyer] = weight
        neighbours["buyer", buyer]["seller", seller] = weight
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contribs = {
            node: scores[node] / sum(edges.values())
            for node, edges in neighbours.items()
        }
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(contribs[src] * w for src, w in edges.items())
            for node, edges in neighbours.items()
        }

    rows = [(*pair, weight) for pair, weight in weights.items()]
    edges_df = create_small_dataframe(
        spark, rows, "seller bigint, buyer bigint, weight bigint"
    )
    ranks_df = bipartite_rank(edges_df, "seller", "buyer", iterations, 0.85)
    expected = [
        (node_id, score)
        for (side, node_id), score in scores.items()
        if side == "seller"
    ]
    assert_same_rows(values(ranks_df, "seller", "score"), expected)
