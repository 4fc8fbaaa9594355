"""Connected components and PageRank as joins and aggregates, checkpointed to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.session import (
    checkpoint_frame,
    run_in_parallel,
    shuffle_partitions,
    create_small_dataframe,
)

# Use fewer than the session's shuffle partitions if each would hold fewer links than this.
LEAST_LINKS_PER_PARTITION = 50_000
# An even number gives every checkpoint interval the same plan, which is compiled once.
ITERATIONS_PER_CHECKPOINT = 4


def _assign_components(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a ``component``: itself or a neighbour, whichever hashes lowest."""
    hashes = {
        column: F.xxhash64(F.lit(seed), column) for column in ("a", "b", "choice")
    }
    min_endpoint = F.when(hashes["a"] < hashes["b"], F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(F.min_by("choice", hashes["choice"]).alias("component"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its component, dropping self-loops and duplicate edges."""
    return (
        edges.join(labels.toDF("a", "new_a"), "a")
        .join(labels.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge (``a``, ``b``) to another node.

    Each pass merges every node into the neighbour, or itself, with the smallest hash, and keeps
    only the edges between different components (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The graph shrinks by a constant factor per pass, regardless of its
    diameter, and no pass collects a component or a node's neighbours in one task.
    """
    passes: list[tuple[DataFrame, int]] = []
    edges = checkpoint_frame(edges.select("a", "b").filter(F.col("a") != F.col("b")))
    while edge_count := edges.count():
        labels = checkpoint_frame(_assign_components(edges, seed=len(passes)))
        # Each edge contributes at most two nodes, each with a node id and a component id.
        max_ids = 4 * edge_count
        passes.append((labels, max_ids))
        edges = checkpoint_frame(
            _contract_edges(edges, broadcast_if_small(labels, max_ids))
        )

    components, next_max_ids = (
        passes.pop() if passes else (edges.toDF("node", "component"), 0)
    )
    for labels, max_ids in reversed(passes):
        next_labels = broadcast_if_small(
            components.toDF("component", "final"), next_max_ids
        )
        final_label = F.coalesce("final", "component").alias("component")
        components = labels.join(next_labels, "component", "left").select(
            "node", final_label
        )
        next_max_ids = max_ids
    return components


def _partition_outgoing_links(
    links: DataFrame, source: str, partitions: int, links_per_salt: int
) -> tuple[DataFrame, int]:
    """Return the links, partitioned by ``source`` and ``slot`` and cached, and the source count.

    ``slot`` is a salt that is 0 except for hubs, whose links are spread over several values. Each
    value covers a partition's worth of links, so there are fewer hubs than partitions.
    """
    hub = F.when(
        F.col("count") > links_per_salt,
        F.struct(source, F.ceil(F.col("count") / links_per_salt)),
    )
    source_count, hubs = (
        links.groupBy(source).count().agg(F.count("*"), F.collect_list(hub)).first()
    )
    salt_counts = create_small_dataframe(
        links.sparkSession, hubs, f"{source} bigint, slots bigint"
    )
    # This must not be constant-folded when there are no hubs, or Spark would lose the partitioning.
    salt = F.pmod(F.xxhash64(*links.columns), F.coalesce("slots", F.lit(1))).alias(
        "slot"
    )
    salted = links.join(F.broadcast(salt_counts), source, "left").select(
        *links.columns, salt
    )
    cached = salted.repartition(partitions, source, "slot").persist()
    # The planner uses a cache's partitioning only once the cache is materialised.
    cached.count()
    return cached, source_count


def bipartite_rank(
    links: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Run PageRank for the ``ranked_col`` side of a bipartite graph with one ``weight`` per pair.

    Returns each node's ``links``, total ``weight`` and ``score``. One side's scores depend only on
    the other side's previous ones, so each iteration computes one side. The links are partitioned
    once per direction, and after that only scores and their partial sums are shuffled.
    """
    links = checkpoint_frame(links)
    link_count = links.count()
    partitions = min(
        shuffle_partitions(links), 2 + link_count // LEAST_LINKS_PER_PARTITION
    )
    links_per_salt = link_count // partitions + 1
    (ranked_links, ranked_node_count), (other_links, other_node_count) = (
        run_in_parallel(
            links.sparkSession,
            lambda: _partition_outgoing_links(
                links, ranked_col, partitions, links_per_salt
            ),
            lambda: _partition_outgoing_links(
                links, other_col, partitions, links_per_salt
            ),
        )
    )
    outgoing = {ranked_col: ranked_links, other_col: other_links}

    uniform_score = 1 / max(ranked_node_count + other_node_count, 1)
    degree_aggs = (F.count("*").alias("links"), F.sum("weight").alias("weight"))
    salts = F.explode(F.sequence(F.lit(0), F.ceil(F.col("links") / links_per_salt) - 1))
    rate_cols = (salts.alias("slot"), (F.col("score") / F.col("weight")).alias("rate"))
    contribution_sum = F.sum(F.col("weight") * F.col("rate"))
    new_score = (contribution_sum * damping + (1 - damping) * uniform_score).alias(
        "score"
    )

    source, target = (
        (other_col, ranked_col) if iterations % 2 else (ranked_col, other_col)
    )
    scores = links.groupBy(source).agg(
        *degree_aggs, F.lit(uniform_score).alias("score")
    )
    try:
        for remaining in reversed(range(iterations)):
            rates = scores.select(source, *rate_cols).repartition(
                partitions, source, "slot"
            )
            contributions = outgoing[source].join(
                rates.hint("shuffle_hash"), [source, "slot"]
            )
            scores = contributions.groupBy(target).agg(*degree_aggs, new_score)
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint_frame(scores)
            source, target = target, source
    finally:
        for cached in outgoing.values():
            cached.unpersist()
    return scores
