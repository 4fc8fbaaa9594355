"""Test source targets, the splitting tree's distribution, and end-to-end corpus mixing."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.mixing import (
    MixOptions,
    document_mix,
    mix_documents,
    mix_report,
    weights_by_source,
    plan_mix,
    cyclic_weights,
)
from orderloom.llm.splitting_tree import (
    SOURCES_PER_TREE,
    assign_blocks_to_shards,
    hypergeometric,
)
from orderloom.session import create_small_dataframe
from tests.llm.corpus import read_table_rows
from tests.support import assert_same_rows, get_physical_plan, settings, values


def redistribute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_size, remaining_weight = sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        targets = {
            source: Fraction(remaining_size * weight, remaining_weight)
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def test_sampled_size_is_close_to_target_for_each_source(spark, corpus):
    rows = [
        (row["doc_id"], len((row["text"] or "").encode().split()), row["source"])
        for row in read_table_rows(corpus)
    ]
    sizes = defaultdict(list)
    for _, size, source in rows:
        sizes[source].append(size)
    targets = redistribute_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )

    report_df = document_mix(spark, corpus)
    report_rows = report_df.collect()
    sampled_sizes = Counter()
    assert_same_rows(
        [
            (row.doc_id, row.size, row.source, row.source_size, row.target)
            for row in report_rows
        ],
        [(*row, sum(sizes[row[2]]), float(targets[row[2]])) for row in rows],
    )
    for row in report_rows:
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max(sizes[name]) / 2
        for name in sizes
    )
    assert "Python" not in get_physical_plan(report_df)


def test_mixes_many_skewed_sources_without_broadcast(spark, inner_plans):
    documents_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id AS doc_id",
        "repeat('w ', 1 + int(id % 7)) AS text",
        "if(id % 3 = 0, 'hot', 'site ' || id) AS source",
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **no_coalesce_conf}
    ):
        report_df = mix_report(plan_mix(documents_df, cyclic_weights()))
        source_totals = (
            report_df.groupBy("source", "source_size", "target").sum("taken").collect()
        )
        assert not any(
            "BroadcastExchange" in plan
            for plan in [*inner_plans, get_physical_plan(report_df)]
        )
    targets = redistribute_targets({source: size for source, size, *_ in source_totals})
    assert len(source_totals) == len(targets) == 60_001
    for source, _, target, sampled_size in source_totals:
        assert (
            math.isclose(target, targets[source])
            and abs(sampled_size - target) <= 7 / 2
        )


def test_shards_are_balanced_across_multiple_trees(spark):
    quotas = [(source, 1 + source % 3) for source in range(5 * SOURCES_PER_TREE + 3)]
    assignments = values(
        assign_blocks_to_shards(
            create_small_dataframe(spark, quotas, "source_no int, blocks bigint"), 70, 1
        )
    )
    assert [row[:2] for row in assignments] == [
        (s, block) for s, n in quotas for block in range(n)
    ]
    shard_sizes = np.bincount([shard for *_, shard in assignments])
    assert len(shard_sizes) == 70 and np.ptp(shard_sizes) == 1


def test_draws_follow_hypergeometric_distribution(spark):
    population, successes, draws = (
        F.lit(value).cast("bigint") for value in (30, 24, 10)
    )
    samples_df = spark.range(20_000).select(
        hypergeometric(population, successes, draws, F.col("id")).alias("k")
    )
    counts = dict(samples_df.groupBy("k").count().collect())
    assert set(counts) <= set(range(4, 11))
    for k in range(4, 11):
        expected = math.comb(24, k) * math.comb(6, 10 - k) / math.comb(30, 10)
        assert counts.get(k, 0) / 20_000 == pytest.approx(expected, abs=0.01)


@pytest.mark.parametrize("shards", [1, 100])
def test_blocks_are_assigned_once_and_randomly_distributed(spark, shards):
    quotas = [(0, 6000), (1, 3000), (2, 1002), (3, 1), (4, 0)]
    quotas_df = create_small_dataframe(spark, quotas, "source_no int, blocks bigint")
    assignments = values(assign_blocks_to_shards(quotas_df, shards, seed=1))
    assert [row[:2] for row in assignments] == [
        (s, block) for s, n in quotas for block in range(n)
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert (
        set(shard_sizes) == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    first_source_counts = np.bincount(
        [shard for source, _, shard in assignments if source == 0]
    )
    assert shards == 1 or first_source_counts.var() == pytest.approx(
        100 * 0.6 * 0.4, rel=0.4
    )


def test_mix_follows_plan_regardless_of_partitioning(documents_of):
    rows = [(n, "w " * 10, "en", "hot") for n in range(300)]
    rows += [(300, "x " * 10, "en", "small")] * 2 + [(None, "y " * 10, "en", None)]
    documents_df = documents_of([*rows, (400, "z " * 10, "en", "unwanted")])
    weight = weights_by_source({"hot": 1, "small": 1, None: 1})
    options = MixOptions(volume=0.5, block_words=20, least_shards=4)

    mix_plan = plan_mix(documents_df.repartition(5), weight, options)
    sampled_sizes = dict(mix_report(mix_plan).groupBy("source").sum("taken").collect())
    assert sampled_sizes == {"hot": 1430, "small": 60, None: 30, "unwanted": 0}
    schedule = values(mix_plan.schedule, "shard", "position", "key.doc_id")
    expected = [(shard, doc_id) for shard, _, doc_id in schedule]
    mixed_df = mix_documents(documents_df, weight, options).select(
        F.spark_partition_id(), "doc_id"
    )
    assert list(map(tuple, mixed_df.collect())) == expected
    assert len(expected) == 152 and {shard for shard, _ in expected} == set(range(4))
