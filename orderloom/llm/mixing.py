"""Mix sources by target weight into shuffled shards, using only built-in Spark functions.

Each source is a stream of whole documents in hash order, repeated for as many epochs as its target
requires and split into blocks of words. A splitting tree assigns the blocks to shards, and rows are
then shuffled within each shard. The text is joined back only when the final plan is executed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.llm.expressions import words
from orderloom.llm.splitting_tree import assign_blocks_to_shards
from orderloom.llm.tables import read_documents
from orderloom.operators.joins import materialize_lookup
from orderloom.operators.ranking import running_totals, top_n_per_group
from orderloom.session import checkpoint_frame

WEIGHT_PATTERN = (5, 2, 1)
# Sum weights as decimals so that the totals do not depend on partitioning.
WEIGHT_TYPE = "decimal(27,12)"
# Offsets are computed in parallel over this many hash buckets per source, regardless of its size.
NUM_BUCKETS = 1024


@dataclass(frozen=True)
class MixOptions:
    """Sampling and sharding options for a mix.

    Attributes:
        volume: Number of words to sample, as a fraction of the total word count.
        most_epochs: Maximum number of times a document may be sampled.
        block_words: Size in words of the blocks assigned to shards.
        least_shards: Minimum number of shards; more are used if they would exceed ``shard_words``.
        shard_words: Target maximum number of words per shard.
        seed: Seed for sampling and shuffling.
    """

    volume: float = 1.0
    most_epochs: int = 3
    block_words: int = 2048
    least_shards: int = 64
    shard_words: int = 2**25
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix.

    Attributes:
        rows: Each input row's ``key``, ``size``, ``source_no`` and ``offset`` in its source.
        sources: Each source's ``source_no``, ``source_size`` and ``target``, in words.
        schedule: The ``shard`` and ``position`` within it of each sampled occurrence of a row.
        shards: The number of shards.
    """

    rows: DataFrame
    sources: DataFrame
    schedule: DataFrame
    shards: int


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


def cyclic_weights(pattern: Sequence[float] = WEIGHT_PATTERN) -> Column:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, null last."""
    return F.array(*map(F.lit, pattern))[F.col("source_no") % len(pattern)]


def _row_key() -> Column:
    """Build a key that distinguishes different documents even if ids are null or duplicated."""
    return F.struct(
        "doc_id", F.xxhash64("source", F.isnull("source"), "text").alias("content")
    )


def source_targets(sizes: DataFrame, weight: Column, options: MixOptions) -> DataFrame:
    """Compute each source's ``target``: its weighted share of the volume, up to ``most_epochs``.

    Uses water-filling: volume that a capped source cannot supply is repeatedly redistributed to the
    others by weight. The final number of words per unit of weight is the maximum obtained by capping
    each prefix of the sources, in the order they reach their caps. Sources with a non-positive
    weight contribute nothing. Ranking runs in parallel over ranges, so it scales to any number of
    sources.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked, _ = running_totals(sources, [F.asc_nulls_last("source")], place=F.lit(1))
    weighted = ranked.withColumn("source_no", F.col("place") - 1).withColumn(
        "weight", F.greatest(weight, F.lit(0)).cast(WEIGHT_TYPE)
    )
    capacity = F.col("source_size").cast("double") * options.most_epochs
    reverse_cap_order = [
        F.try_divide(capacity, "weight").desc_nulls_first(),
        "source_no",
    ]
    cumulative, totals = running_totals(
        weighted,
        reverse_cap_order,
        open_size=F.col("source_size"),
        open_weight=F.col("weight"),
    )
    volume = float(totals["open_size"] * options.volume)
    capped = (totals["open_size"] - F.col("open_size")) * options.most_epochs
    level = (
        cumulative.agg(F.max(F.try_divide(volume - capped, "open_weight"))).first()[0]
        or 0.0
    )
    target = F.least(capacity, level * F.col("weight"))
    return cumulative.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _assign_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Assign each row an ``offset``: the number of words before it in one epoch of its source."""
    source_lookup = sources.select(F.col("source").alias("name"), "source_no")
    rows = (
        sizes.join(source_lookup, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("lot", F.xxhash64(F.lit(seed), "key"))
        .withColumn("lane", F.pmod("lot", F.lit(NUM_BUCKETS)))
    )

    def sum_preceding(*order_by: str, keys: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    bucket_key = ["source_no", "lane"]
    buckets = rows.groupBy(bucket_key).agg(F.sum("size").alias("size"))
    starts = buckets.select(
        *bucket_key, sum_preceding("lane", keys=["source_no"]).alias("start")
    )
    offset = F.col("start") + sum_preceding("lot", "key", keys=bucket_key)
    return rows.join(starts, bucket_key).select(
        "key", "size", "source_no", offset.alias("offset")
    )


def _sample_rows(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Return one row per sampled occurrence, with its word offset in the source stream as ``at``.

    The full epochs are followed by the documents that still fit within the target. The document
    closest in size to the remaining gap is then added if it reduces the error. Each pass joins the
    rows to a single source table, so Spark can split a skewed source when it cannot broadcast.
    """
    non_empty = rows.filter(F.col("size") > 0)
    fits = F.col("offset") + F.col("size") <= F.col("rest")
    epochs = F.floor(F.try_divide("target", "source_size"))
    remainder = F.greatest(F.col("target") - epochs * F.col("source_size"), F.lit(0.0))
    # In each non-empty source, exactly one document crosses the target boundary.
    plans = checkpoint_frame(
        non_empty.join(
            sources.withColumns({"epochs": epochs, "rest": remainder}), "source_no"
        )
        .filter(~fits & (F.col("offset") <= F.col("rest")))
        .select(
            "source_no",
            "source_size",
            "epochs",
            "rest",
            F.col("offset").alias("filled"),
        )
    )

    gap = F.col("rest") - F.col("filled")
    best_fit_key = F.struct(F.abs(F.col("size") - gap).alias("miss"), "offset")
    best_fits = (
        non_empty.join(materialize_lookup(plans), "source_no")
        .filter(~fits & (F.col("size") < 2 * gap))
        .groupBy("source_no")
        .agg(F.min(best_fit_key)["offset"].alias("closer"))
    )
    is_best_fit = F.col("offset").eqNullSafe(F.col("closer"))
    is_full_epoch = F.col("epoch") < F.col("epochs")
    epoch_offset = F.when(is_best_fit & ~is_full_epoch, F.col("filled")).otherwise(
        F.col("offset")
    )
    return (
        non_empty.join(
            materialize_lookup(plans.join(best_fits, "source_no", "left")), "source_no"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "epochs")))
        .filter(is_full_epoch | fits | is_best_fit)
        .select(
            *rows.columns,
            (F.col("epoch") * F.col("source_size") + epoch_offset).alias("at"),
        )
    )


def plan_mix(
    documents: DataFrame, weight: Column, options: MixOptions = MixOptions()
) -> MixPlan:
    """Plan how often each document is sampled and where it goes; ``weight`` is per ``source``.

    Documents are never split, and a source misses its target by at most half a document. A null
    source is treated as its own source. Texts without words are never sampled. Duplicate rows count
    as separate documents. The plan depends only on row values, so it is deterministic across runs.
    """
    size = F.size(words("text")).cast("bigint")
    sizes = checkpoint_frame(
        documents.select(_row_key().alias("key"), "source", size.alias("size"))
    )
    sources = materialize_lookup(source_targets(sizes, weight, options))
    rows = checkpoint_frame(_assign_offsets(sizes, sources, options.seed))
    samples = checkpoint_frame(_sample_rows(rows, sources))

    length = F.max(F.col("at") + F.col("size"))
    quotas = samples.groupBy("source_no").agg(
        F.ceil(length / options.block_words).alias("blocks")
    )
    total_words = samples.agg(F.sum("size")).first()[0] or 0
    num_shards = max(options.least_shards, math.ceil(total_words / options.shard_words))
    blocks = assign_blocks_to_shards(quotas, num_shards, options.seed)

    sort_key = F.xxhash64(F.lit(options.seed), "source_no", "at")
    position = F.row_number().over(
        Window.partitionBy("shard").orderBy(sort_key, "source_no", "at")
    )
    schedule = (
        samples.withColumn("block", F.expr(f"at div {options.block_words:d}"))
        # Force a sort-merge join: Spark estimates one block per source and could wrongly broadcast.
        .join(blocks.hint("merge"), ["source_no", "block"]).select(
            *rows.columns, "block", "shard", position.alias("position")
        )
    )
    return MixPlan(rows, sources, schedule, num_shards)


def mix_report(plan: MixPlan) -> DataFrame:
    """Report each input row's ``size``, its source's size and target, and the words ``taken``."""
    join_keys = ["source_no", "offset", "size"]
    sampled_words = plan.schedule.groupBy(join_keys).agg(F.sum("size").alias("taken"))
    return (
        plan.rows.join(sampled_words, join_keys, "left")
        .join(plan.sources, "source_no")
        .withColumn("taken", F.coalesce("taken", F.lit(0)))
        .select("key.doc_id", "size", "source_size", "target", "taken", "source")
    )


def mix_documents(
    documents: DataFrame, weight: Column, options: MixOptions = MixOptions()
) -> DataFrame:
    """Return the full input row for each sampled occurrence, with one partition per shard."""
    plan = plan_mix(documents, weight, options)
    schedule = plan.schedule.select("key", "shard", "position")
    rows = documents.select(_row_key().alias("key"), F.struct("*").alias("row"))
    mixed = top_n_per_group(rows, ["key"], ["key"], 1).join(schedule, "key")
    sharded = mixed.repartitionById(plan.shards, F.col("shard"))
    return sharded.sortWithinPartitions("position").select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when source weights cycle through 5, 2, 1."""
    return mix_report(plan_mix(read_documents(spark, data_dir), cyclic_weights()))
