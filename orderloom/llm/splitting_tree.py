"""Assign each source's blocks to shards as a uniform shuffle would, without enumerating the blocks.

The root of a binary tree holds the source quotas. Each node allocates the left half of its shards
their exact share of blocks, sampling the count per source from the multivariate hypergeometric
distribution. All randomness comes from node hashes, so task retries are deterministic. Each group
of ``SOURCES_PER_TREE`` sources has its own tree, so node size is bounded for any number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.expressions import bind, hash_uniform
from orderloom.operators.ranking import running_totals
from orderloom.session import shuffle_partitions

SOURCES_PER_TREE = 256
LEVELS_PER_SHUFFLE = 6
# A prime larger than any quota, so striding modulo the quota visits each block exactly once.
STRIDE = 2**61 - 1


def hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` items are among ``draws`` out of ``total``, given ``seed``.

    Log probabilities are computed by recurrence and sampled exactly with the Gumbel-max trick.
    Outcomes in the truncated tails have probability below 1e-21.
    """
    mean = draws.cast("double") * successes / F.greatest(total, F.lit(1))
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.floor(mean - max_deviation), draws + successes - total, F.lit(0)
    )
    upper_bound = F.least(F.ceil(mean + max_deviation), successes, draws)

    def make_state(log_weight: Column, best: Column) -> Column:
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.cast("bigint").alias("outcome"))

    def update_state(acc: Column, k: Column) -> Column:
        score = acc["log_weight"] - F.ln(-F.ln(hash_uniform(seed, k)))
        numerator = (successes - k).cast("double") * (draws - k)
        pmf_ratio = numerator / (k + 1) / (total - successes - draws + k + 1)
        best = F.greatest(acc["best"], make_candidate(score, k))
        return make_state(acc["log_weight"] + F.ln(pmf_ratio), best)

    init = make_state(F.lit(0.0), make_candidate(F.lit(float("-inf")), lower_bound))
    return F.aggregate(F.sequence(lower_bound, upper_bound), init, update_state)[
        "best"
    ]["outcome"]


def _source_range(source: Column, start: Column, num_blocks: Column) -> Column:
    """Build a range of draw indices for ``source``, a struct of the source's number and quota."""
    return F.struct(
        source.alias("source"), start.alias("first"), num_blocks.alias("blocks")
    )


def _blocks_for_shards(shard: Column, num_shards: Column, total_shards: int) -> Column:
    """Count the blocks a tree allocates to the ``num_shards`` shards starting at ``shard``.

    Global block positions are assigned to shards round-robin, and the tree covers those from its
    ``start`` to its ``end``. This keeps the trees' remainders from accumulating in the same shards.
    """

    def count_before(bound: str) -> Column:
        remainder = F.least(
            F.greatest(F.col(bound) % total_shards - shard, F.lit(0)), num_shards
        )
        return F.expr(f"`{bound}` div {total_shards:d}") * num_shards + remainder

    return count_before("end") - count_before("start")


def _split_node(total_shards: int, seed: int) -> tuple[Column, Column]:
    """Return expressions for the left child's ``drawn`` count per source and for the child nodes.

    A node with a single shard is its own only child.
    """
    left_shards = F.shiftright("shards", 1)
    left_total = _blocks_for_shards(F.col("shard"), left_shards, total_shards)

    def make_state(total: Column, draws: Column, drawn: Column) -> Column:
        return F.struct(
            total.alias("total"), draws.alias("draws"), drawn.alias("drawn")
        )

    def sample_source(acc: Column, share: Column) -> Column:
        draw_seed = F.xxhash64(F.lit(seed), "shard", "shards", share["source"])
        return bind(
            hypergeometric(acc["total"], share["blocks"], acc["draws"], draw_seed),
            lambda k: make_state(
                acc["total"] - share["blocks"],
                acc["draws"] - k,
                F.array_append(acc["drawn"], k),
            ),
        )

    def make_child(
        shard: Column, num_shards: Column, total: Column, split_fn
    ) -> Column:
        shares = F.filter(
            F.zip_with("shares", "drawn", split_fn), lambda s: s["blocks"] > 0
        )
        fields = {
            "shard": shard,
            "shards": num_shards,
            "total": total,
            "shares": shares,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    left = make_child(
        F.col("shard"),
        left_shards,
        left_total,
        lambda s, k: _source_range(s["source"], s["first"], k),
    )
    right = make_child(
        F.col("shard") + left_shards,
        F.col("shards") - left_shards,
        F.col("total") - left_total,
        lambda s, k: _source_range(s["source"], s["first"] + k, s["blocks"] - k),
    )
    init = make_state(F.col("total"), left_total, F.array().cast("array<bigint>"))
    drawn = F.aggregate("shares", init, sample_source)["drawn"]
    children = F.inline(F.filter(F.array(left, right), lambda node: node["total"] > 0))
    return drawn, children


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``block``, given each ``source_no`` and its number of ``blocks``.

    Shard sizes differ by at most one block. Each shard gets a range of every source's draw indices,
    and a permutation maps those indices to blocks, so no block is assigned twice.
    """
    source = F.struct("source_no", F.col("blocks").alias("quota"))
    full_range = _source_range(source, F.lit(0).cast("bigint"), F.col("blocks"))
    roots = (
        quotas.filter(F.col("blocks") > 0)
        .groupBy(F.expr(f"source_no div {SOURCES_PER_TREE}").alias("tree"))
        .agg(
            F.sum("blocks").alias("total"),
            F.sort_array(F.collect_list(full_range)).alias("shares"),
        )
    )
    roots, _ = running_totals(roots, ["tree"], end=F.col("total"))
    nodes = roots.withColumns(
        {
            "start": F.col("end") - F.col("total"),
            "shard": F.lit(0),
            "shards": F.lit(num_shards),
        }
    )
    drawn, children = _split_node(num_shards, seed)
    for level in range((num_shards - 1).bit_length()):
        if level % LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(shuffle_partitions(nodes), "start", "shard")
        nodes = nodes.withColumn("drawn", drawn).select("start", "end", children)

    draw_index = F.explode(F.sequence("first", F.col("first") + F.col("blocks") - 1))
    draws = nodes.select("shard", F.inline("shares")).select(
        "shard", "source.*", draw_index.alias("draw")
    )
    strided_index = F.col("draw").cast("decimal(18,0)") * STRIDE + F.hash(
        F.lit(seed), "source_no"
    )
    block = F.pmod(strided_index, F.col("quota")).cast("bigint").alias("block")
    return draws.select("source_no", block, "shard")
